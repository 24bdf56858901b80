"""Validation of headerless tab-separated rating lines.

A line that is empty or only white space is skipped and not counted.  Other lines split at TAB;
fields 1 to 3 are ``user_id``, ``film_id`` and ``rating`` and later fields are ignored.  A field is
empty when missing or zero-length and parses when it is an optional sign and digits within the
32-bit range once space, TAB and CR are trimmed.  A line is valid when all three fields parse;
otherwise its reason names the first failing field as ``empty:<col>`` or ``invalid:<col>``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestream.functions.parsing import is_empty_field, parse_int32, parse_int64

RATING_FIELDS = ("user_id", "film_id", "rating")


def is_blank_line(line: Column) -> Column:
    return line.rlike(r"^\s*\z")


def raw_fields(lines: DataFrame, line_col: str = "line", names: Sequence[str] = RATING_FIELDS) -> DataFrame:
    """Non-blank lines with their first fields as raw text: missing or zero-length fields are NULL."""
    parts = F.split(F.col(line_col), "\t", -1)
    fields = []
    for i, name in enumerate(names):
        f = F.get(parts, i)
        fields.append(F.when(F.length(f) > 0, f).alias(name))
    keep = [c for c in lines.columns if c not in names]
    return lines.filter(~is_blank_line(F.col(line_col))).select(*keep, *fields)


def validate_rows(df: DataFrame, int_fields: Sequence[str]) -> DataFrame:
    """Rows whose text fields ``int_fields`` are all non-empty and parse as 32-bit integers,
    with those fields replaced by their INT values; other columns are kept."""
    parsed = df.withColumn("_reason", reject_reason(int_fields)).filter(F.col("_reason").isNull())
    return parsed.select(
        *[parse_int32(F.col(c)).alias(c) if c in int_fields else F.col(c) for c in df.columns]
    )


def reject_rows_with_reason(df: DataFrame, int_fields: Sequence[str], reason: str = "reason") -> DataFrame:
    """The complement of :func:`validate_rows`: failing rows as stored, with the reason of the
    first failing field (``empty:<col>`` or ``invalid:<col>``)."""
    return df.withColumn(reason, reject_reason(int_fields)).filter(F.col(reason).isNotNull())


def reject_reason(names: Sequence[str] = RATING_FIELDS) -> Column:
    """``empty:<col>`` / ``invalid:<col>`` for the first failing raw field, NULL when all parse."""
    branches = None
    for name in names:
        raw = F.col(name)
        for cond, label in (
            (is_empty_field(raw), f"empty:{name}"),
            (parse_int32(raw).isNull(), f"invalid:{name}"),
        ):
            branches = F.when(cond, F.lit(label)) if branches is None else branches.when(cond, F.lit(label))
    return branches


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every non-blank line with parsed ``user_id``, ``film_id``, ``rating`` (INT), the raw
    fourth field ``extra`` and ``reason`` (NULL for a valid line)."""
    fields = raw_fields(lines, line_col, (*RATING_FIELDS, "epoch"))
    parsed = [parse_int32(F.col(n)).alias(n) for n in RATING_FIELDS]
    keep = [c for c in fields.columns if c not in (*RATING_FIELDS, "epoch")]
    return fields.select(*keep, reject_reason().alias("reason"), *parsed, F.col("epoch"))


def valid_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull())


def reject_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull())


def row_counts(classified: DataFrame) -> DataFrame:
    """``rows_read``, ``rows_written``, ``rows_rejected`` as one row."""
    return classified.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reason").isNull()).alias("rows_written"),
    ).select(
        "rows_read", "rows_written", (F.col("rows_read") - F.col("rows_written")).alias("rows_rejected")
    )


def epoch_timestamp(epoch_text: Column) -> Column:
    """A field of epoch seconds as a timestamp when it parses as a 64-bit integer, else NULL.

    Also NULL beyond what the microseconds of a timestamp can count, about 292,000 years.
    """
    secs = parse_int64(epoch_text)
    in_range = secs.between(-9_223_372_036_854, 9_223_372_036_854)
    return F.when(in_range, F.timestamp_seconds(secs))
