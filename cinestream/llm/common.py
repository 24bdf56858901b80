"""Shared pieces: words of a text, spare column names and gapless numbering of ordered rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestream import storage

# Words are runs of anything but these six ASCII white-space characters.
WORD_GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; NULL and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def spare_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each lengthened until no column of ``df`` has it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found.append(name)
    return found


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with ``name``: each row's 0-based place in the whole table ordered by ``order``.

    The rows are range-partitioned, sorted and written once to the shared folder, so no task
    sees more than its range.  Only the row counts of the partitions meet in one place.  Keep
    ``df`` narrow.  Rows equal in ``order`` get neighbouring places in any order.
    """
    part, rows, before = spare_names(df, "part", "rows", "before")
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = storage.materialize(ranged.withColumn(name, F.monotonically_increasing_id()), "order")
    # monotonically_increasing_id holds the partition above bit 33 and the row's place below.
    stored = stored.withColumn(part, F.shiftright(name, 33))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        stored.groupBy(part)
        .agg(F.count("*").alias(rows))
        .select(part, F.coalesce(F.sum(rows).over(earlier), F.lit(0)).alias(before))
    )
    return (
        stored.join(F.broadcast(starts), part)
        .withColumn(name, F.col(name).bitwiseAND((1 << 33) - 1) + F.col(before))
        .drop(part, before)
    )
