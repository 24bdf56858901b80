"""Strict integer parsing of text fields and time helpers that ignore the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def trim_field(col: Column) -> Column:
    """Remove leading and trailing space, TAB and CR."""
    return F.regexp_replace(col, r"^[ \t\r]+|[ \t\r]+\z", "")


def parse_int32(col: Column) -> Column:
    """The value of an optional sign and decimal digits (after trimming space, TAB and CR)
    within the 32-bit range, else NULL.  ``'007'``, ``'+4'`` and ``' 7'`` parse; ``'3.5'``,
    ``'x'``, ``'4,5'`` and ``'2147483648'`` do not."""
    t = trim_field(col)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("int"))


def parse_int64(col: Column) -> Column:
    """Like :func:`parse_int32` for the 64-bit range."""
    t = trim_field(col)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("bigint"))


def is_empty_field(col: Column) -> Column:
    """A field is empty when it is missing (NULL) or has zero length."""
    return col.isNull() | (F.length(col) == 0)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def floor_seconds(ts: Column, seconds: int) -> Column:
    """Epoch second of ``ts`` rounded down to a multiple of ``seconds``."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)) * F.lit(seconds)


def truncate_ts(ts: Column, seconds: int) -> Column:
    """``ts`` rounded down to a whole multiple of ``seconds`` since the epoch (UTC hour, minute)."""
    return F.timestamp_seconds(floor_seconds(ts, seconds))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, microseconds as the fraction."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
