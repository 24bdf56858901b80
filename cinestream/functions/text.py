"""Line splitting, space tokenization, word runs and white-space trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: white space in the ASCII sense plus the Unicode space separators.
_WS = r"[\s\p{Z}]"


def split_lines(text: Column) -> Column:
    """Pieces of ``text`` between LF characters, empty pieces included; CR stays in the piece."""
    return F.split(text, "\n", -1)


def space_tokens(line: Column) -> Column:
    """Words of a line split at single spaces.

    A line made only of spaces has no words.  Otherwise trailing spaces are dropped and every
    single space separates two words, so ``'a  b'`` gives ``['a', '', 'b']``, ``' a'`` gives
    ``['', 'a']`` and an empty line gives ``['']``.  TAB and CR belong to words.
    """
    trimmed = F.regexp_replace(line, r" +\z", "")
    return F.when(line.rlike(r"^ +\z"), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


def word_runs(text: Column) -> Column:
    """Maximal runs of characters other than space, TAB, CR and LF."""
    return F.regexp_extract_all(text, F.lit(r"[^ \t\r\n]+"), 0)


def strip_ws(col: Column) -> Column:
    """``col`` without leading and trailing white space."""
    return F.regexp_replace(col, rf"^{_WS}+|{_WS}+\z", "")


def shorten(col: Column, width: int = 20) -> Column:
    """Display form of a string: values longer than ``width`` code points are cut to
    ``width - 3`` characters followed by ``...``."""
    return F.when(
        F.char_length(col) > width, F.concat(F.substring(col, 1, width - 3), F.lit("..."))
    ).otherwise(col)
