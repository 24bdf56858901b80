"""Counting, measures per dimension, shares, top-n and the dashboard summary.

All of them are hash aggregations with partial (map-side) aggregation, so a dimension value
that holds a large share of the rows costs one pre-aggregated row per map task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestream.operators.relational import with_rank


def word_count(words: DataFrame, col: str = "word") -> DataFrame:
    """Occurrences of each distinct value of ``col``: ``(word, n)``."""
    return words.groupBy(F.col(col).alias("word")).agg(F.count(F.lit(1)).alias("n"))


def measure_by(
    df: DataFrame, dimension: str, measure: Column | None = None, name: str = "n"
) -> DataFrame:
    """One row per member of ``dimension`` with an aggregate ``measure`` (default: row count).

    Members whose measure is NULL are dropped, like a cube query that hides empty cells.
    """
    m = F.count(F.lit(1)) if measure is None else measure
    return df.groupBy(dimension).agg(m.alias(name)).filter(F.col(name).isNotNull())


def with_share(counts: DataFrame, n_col: str = "n", share: str = "share") -> DataFrame:
    """Add ``share = n / sum(n)``; the total is a one-row aggregate joined by broadcast."""
    total = counts.agg(F.sum(n_col).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        *counts.columns, F.try_divide(F.col(n_col), F.col("_total")).cast("double").alias(share)
    )


def category_share(df: DataFrame, dimension: str, measure: Column | None = None) -> DataFrame:
    """Each member's fraction of the whole: ``(dimension, share)``."""
    return with_share(measure_by(df, dimension, measure)).select(dimension, "share")


def top_n(
    df: DataFrame,
    dimension: str,
    n: int = 10,
    measure: Column | None = None,
    name: str = "n",
) -> DataFrame:
    """The ``n`` members with the largest measure, ranked 1..n; ties by member ascending, NULL last.

    The limit is a distributed top-n, so only ``n`` rows per task reach the final ranking.
    """
    agg = measure_by(df, dimension, measure, name)
    order = [F.col(name).desc(), F.col(dimension).asc_nulls_last()]
    top = agg.orderBy(*order).limit(n)
    return with_rank(top, order).select("rank", dimension, name)


def dashboard_summary(
    df: DataFrame,
    dimensions: Sequence[str],
    top_dimensions: Sequence[str] = (),
    top_n_rows: int = 10,
) -> DataFrame:
    """All panels of a dashboard as one ``(dimension, member, n, rank)`` table from one scan.

    One ``GROUPING SETS`` aggregate counts every dimension in a single pass; ``grouping()``
    tells a grouped-away column from a NULL member.  Dimensions in ``top_dimensions`` keep their
    ``top_n_rows`` largest members (ties by member ascending, NULL last) and get a rank; the
    others get a NULL rank.
    """
    dims = list(dimensions)
    grouped = df.groupingSets([[d] for d in dims], *dims).agg(
        F.count(F.lit(1)).alias("n"), *[F.grouping(d).alias(f"_g_{d}") for d in dims]
    )
    dimension = F.coalesce(*[F.when(F.col(f"_g_{d}") == 0, F.lit(d)) for d in dims])
    member = F.coalesce(*[F.when(F.col(f"_g_{d}") == 0, F.col(d).cast("string")) for d in dims])
    panels = grouped.select(dimension.alias("dimension"), member.alias("member"), "n")
    if not top_dimensions:
        return panels.withColumn("rank", F.lit(None).cast("int"))
    # A ranked dimension is one window group; every member of another dimension is a group of
    # its own (rank 1).  One "row_number() <= n" filter then keeps all unranked members and the
    # top n of ranked dimensions, and Spark pre-limits each group before the shuffle.
    is_top = F.col("dimension").isin(list(top_dimensions))
    group = F.when(is_top, F.lit(None).cast("string")).otherwise(F.col("member"))
    w = Window.partitionBy("dimension", group.alias("_grp")).orderBy(
        F.col("n").desc(), F.col("member").asc_nulls_last()
    )
    ranked = panels.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= top_n_rows)
    return ranked.select(
        "dimension", "member", "n", F.when(is_top, F.col("_rn")).cast("int").alias("rank")
    )
