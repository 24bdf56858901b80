"""Mixing sources to target weights by hashed budgets, without sorting any documents.

Every document has a fixed place in [0, 2^36) from a hash of its id.  A source that gives only
part of its words gives the documents below a threshold.  The threshold is found from word
sums by source and hash bucket: the bucket where the running sum crosses the budget is split
again, and only that one, until it holds single documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestream import storage
from cinestream.llm.common import spare_names, word_count
from cinestream.sources.tables import read_table

BITS, LEVELS = 12, 3
WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS
) -> DataFrame:
    """Per source: its words, ``source_size``, and the words it should give, ``target``.

    Sources in code point order, NULL last, weigh ``weights`` in turn and share the words of
    all sources.  No target exceeds ``most_repeats`` times its source; what that cuts off is
    shared again by weight.  So ``target = min(cap, level * weight)`` for one common level,
    found by taking sources in the order in which a rising level fills them.  The windows
    see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    share = F.element_at(
        F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, len(weights)) + 1
    )
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", share)
        .withColumn("cap", F.col("source_size") * float(most_repeats))
        .withColumn("fill", F.col("cap") / F.col("weight"))
    )
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(
        F.sum("weight").over(before), F.lit(0.0)
    )
    levels = sources.withColumn("level", left / weight_left)
    # The first source that the level does not fill sets the level for it and all after it.
    level = F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "level"))).over(everything)
    return levels.withColumn("common", level["level"]).select(
        "source",
        "source_size",
        F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def hash_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source: ``threshold`` such that documents with ``place`` below it fill ``budget``.

    ``sizes`` has source, size and place; ``budgets`` has source and budget.  Each level reads
    the word sums of ``2^BITS`` buckets per source, and levels after the first only the rows
    in the bucket where the source's budget ends.  The last bucket goes in if that comes
    nearer to the budget.
    """
    found = budgets.select(
        "source", F.col("budget").cast("double").alias("left"), F.lit(0).cast("long").alias("start")
    )
    for level in range(1, LEVELS + 1):
        width = BITS * (LEVELS - level)
        inside = sizes.join(
            found.select(F.col("source").alias("of"), "left", "start"),
            F.col("source").eqNullSafe(F.col("of")),
        )
        if level > 1:
            inside = inside.filter(F.shiftright("place", width + BITS) == F.shiftright("start", width + BITS))
        bucket = F.shiftright("place", width)
        running = Window.partitionBy("source").orderBy("bucket")
        sums = (
            inside.groupBy("source", bucket.alias("bucket"))
            .agg(F.sum("size").alias("words"), F.first("left").alias("left"))
            .withColumn("upto", F.sum("words").over(running))
        )
        crossing = F.col("upto") > F.col("left")
        before = F.col("upto") - F.col("words")
        step = sums.groupBy("source").agg(
            F.min(F.when(crossing, F.struct("bucket", before.alias("before"), "words"))).alias("at"),
            F.first("left").alias("left"),
        )
        start = F.shiftleft(F.col("at.bucket"), width)
        if level == LEVELS:
            short = F.col("left") - F.col("at.before")
            start = start + F.when(2 * short > F.col("at.words"), 1).otherwise(0)
        # A budget that no bucket exceeds takes every document.
        found = storage.materialize(
            step.select(
                "source",
                (F.col("left") - F.coalesce("at.before", F.lit(0))).alias("left"),
                F.coalesce(start, F.lit(1 << (BITS * LEVELS))).alias("start"),
            ),
            "thresholds",
        )
    return found.select("source", F.col("start").alias("threshold"))


def mix(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS
) -> DataFrame:
    """Per document: how often the mix takes it (``copies``) and the figures behind that.

    Returns doc_id, source, size (words), source_size, target, copies.  A source whose target
    exceeds its words is taken whole as often as it fits, then in part.  Rows with the same id
    share one place, so they are taken together; the NULL source is a source of its own.  A
    text without words has size 0 and follows its place like any other.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - BITS * LEVELS)
    sizes = storage.materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place.alias("place")),
        "sizes",
    )
    targets = storage.materialize(source_targets(sizes, weights, most_repeats), "targets")
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumn("whole", whole).withColumn(
        "budget", F.col("target") - F.col("whole") * F.col("source_size")
    )
    thresholds = hash_thresholds(sizes, targets.filter("budget > 0")).withColumnRenamed("source", "of")
    plan = targets.join(thresholds, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "whole", "threshold"
    )
    extra = F.when(F.col("place") < F.col("threshold"), 1).otherwise(0)
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("whole") + extra).cast("int").alias("copies"),
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the words that the mix takes from it, repeats counted."""
    return mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them."""
    of, origin, copies, each = spare_names(docs, "of", "origin", "copies", "each")
    # Rows that repeat an id within a source are taken alike.
    taken = mix(docs).filter("copies > 0").groupBy("doc_id", "source").agg(F.max("copies").alias(copies))
    taken = taken.withColumnsRenamed({"doc_id": of, "source": origin})
    same = F.col("doc_id").eqNullSafe(F.col(of)) & F.col("source").eqNullSafe(F.col(origin))
    return (
        docs.join(taken, same)
        .withColumn(each, F.explode(F.sequence(F.lit(1), F.col(copies))))
        .select(*docs.columns)
    )
