"""Standard spellings of member demographics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinestream.functions.text import strip_ws


def clean_gender(col: Column) -> Column:
    """Trimmed and upper-cased: ``M``/``MALE`` give ``M``, ``F``/``FEMALE`` give ``F``, else NULL."""
    g = F.upper(strip_ws(col))
    return F.when(g.isin("M", "MALE"), F.lit("M")).when(g.isin("F", "FEMALE"), F.lit("F"))


def clean_occupation(col: Column) -> Column:
    """Trimmed and lower-cased; empty gives NULL."""
    o = F.lower(strip_ws(col))
    return F.when(o != "", o)


def clean_age(col: Column) -> Column:
    """Ages from 1 to 120 are kept, anything else becomes NULL."""
    return F.when(col.between(1, 120), col)


def clean_zip(col: Column) -> Column:
    """Trimmed and upper-cased with leading zeros kept; empty gives NULL."""
    z = F.upper(strip_ws(col))
    return F.when(z != "", z)


def age_band(age: Column, width: int = 10) -> Column:
    """Age rounded down to a multiple of ``width`` (NULL stays NULL)."""
    return (F.floor(age / F.lit(width)) * F.lit(width)).cast("int")
