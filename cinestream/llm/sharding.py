"""Dealing rows to shards through fixed virtual slots.

A row's key hashes to one of several thousand slots for good.  A small versioned table says
which shard holds each slot; shards are filled, added or evened out by editing that table, so
only the rows of the slots that change hands move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestream import storage
from cinestream.sources.tables import read_table

SLOTS = 8192
ROW_OVERHEAD = 16


def slot_of(*keys: str, slots: int = SLOTS):
    """The slot of a row's key; equal keys, NULL included, share one."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_bytes(rows: DataFrame) -> dict[int, int]:
    """Bytes per slot of ``rows`` (slot, size): at most one number per slot."""
    return {r[0]: r[1] for r in rows.groupBy("virtual_slot").agg(F.sum("size")).collect()}


def rebalanced(
    sizes: dict[int, int], shards: int, current: dict[int, int] | None = None, slots: int = SLOTS
) -> dict[int, int]:
    """A shard from 0 to ``shards`` - 1 for every slot, with nearly equal bytes per shard.

    Slots stay where ``current`` has them unless that shard is gone or over the mean; the
    rest go, largest first, to whichever shard then holds least.
    """
    current = current or {}
    mean = sum(sizes.values()) / shards
    held = [0] * shards
    placed: dict[int, int] = {}
    loose = []
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        shard = current.get(slot)
        if shard is not None and shard < shards and held[shard] + sizes.get(slot, 0) <= mean:
            placed[slot] = shard
            held[shard] += sizes.get(slot, 0)
        else:
            loose.append(slot)
    # Ties go to the shard with fewer slots, so that empty slots spread as well.
    owned = [0] * shards
    for shard in placed.values():
        owned[shard] += 1
    heap = [(held[s], owned[s], s) for s in range(shards)]
    heapq.heapify(heap)
    for slot in loose:
        size, count, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (size + sizes.get(slot, 0), count + 1, shard))
    return placed


def save_map(spark: SparkSession, placed: dict[int, int], path: str, version: int) -> None:
    """Store one version of the slot map below ``path``; an existing version is an error."""
    rows = spark.createDataFrame(sorted(placed.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int) -> dict[int, int]:
    return {r[0]: r[1] for r in spark.read.parquet(f"{path}/version={version}").collect()}


def assigned(rows: DataFrame, placed: dict[int, int], order: list[str]) -> DataFrame:
    """``rows`` (with virtual_slot) plus their shard and their gapless place in it, ``slot``.

    Rows are numbered within their virtual slot, and each slot starts where the slots before
    it in the shard end.  Only the map and one count per slot are sent to every task.
    """
    spark = rows.sparkSession
    counts = {r[0]: r[1] for r in rows.groupBy("virtual_slot").count().collect()}
    starts, ends = [], {}
    for slot, shard in sorted(placed.items()):
        starts.append((slot, shard, ends.get(shard, 0)))
        ends[shard] = ends.get(shard, 0) + counts.get(slot, 0)
    table = spark.createDataFrame(starts, "virtual_slot int, shard int, start long")
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order))
    return (
        rows.withColumn("place", place)
        .join(F.broadcast(table), "virtual_slot")
        .withColumn("slot", F.col("start") + F.col("place") - 1)
        .drop("start", "place")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard among ``shards`` of nearly equal bytes, and its place there.

    A document weighs the UTF-8 bytes of its text, none if NULL, plus a fixed overhead.
    """
    body = F.coalesce("text", F.lit(""))
    rows = storage.materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (F.octet_length(body) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(body.cast("binary")).alias("text_crc32"),
            slot_of("doc_id").alias("virtual_slot"),
        ),
        "sized",
    )
    path = storage.run_dir(spark, "slot_map")
    save_map(spark, rebalanced(slot_bytes(rows), shards), path, version=1)
    dealt = assigned(rows, load_map(spark, path, version=1), ["doc_id", "text_crc32", "size"])
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
