"""Near-duplicate documents by SimHash, with ring-shaped pigeonhole filtering.

A 64-bit fingerprint is split into a ring of eight bytes.  If two fingerprints differ in at
most three bits, some byte starts a chain whose first ``l`` bytes differ in at most
``3 l / 8`` bits together, for every ``l``.  So its first two bytes agree, and of the next
three at most one differs, by one bit.  Fingerprints are therefore compared only if they share
four such bytes, which gives 24 keys of 32 bits each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestream import storage
from cinestream.llm.common import spare_names
from cinestream.operators.graph import connected_components
from cinestream.sources.tables import read_table

SHINGLE = 3
MAX_BITS = 3
SEED = 42
BLOCK = 4096
ORDER = ["pattern", "key", "a", "b"]


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased.  A text with fewer words than ``shingle`` is one shingle; a NULL text
    or one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[s : e - 1], SEED) for s, e in zip(starts, ends[shingle - 1 :])]
    hashes = np.array(hashes or [digest(joined, SEED)], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65536):
        block = hashes[i : i + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fingerprint) for every row of ``docs``."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", of("text").alias("fingerprint"))


def _chain_keys() -> F.Column:
    """The 24 keys of a fingerprint: four bytes of a chain, the others blanked."""
    keys = []
    for start in range(8):
        for left_out in (2, 3, 4):
            kept = [(start + i) % 8 for i in range(5) if i != left_out]
            mask = sum(0xFF << (8 * byte) for byte in kept)
            mask -= (mask >> 63) << 64
            keys.append(
                F.struct(
                    F.lit(3 * start + left_out - 2).alias("pattern"),
                    F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"),
                )
            )
    return F.inline(F.array(*keys))


def _linked(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """For sorted rows, link each fingerprint of a group to one that it is connected to."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fingerprint"].to_numpy()
        columns = [rows[c].to_numpy() for c in ORDER]
        new = np.ones(len(rows), dtype=bool)
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(rows)))
        pairs = starts[sizes == 2]
        near = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= max_bits]
        left, right = [values[near]], [values[near + 1]]
        for at, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            # Walk each component from one member: every other member is reached once.
            unseen = values[at : at + size]
            while len(unseen):
                root, unseen = unseen[0], unseen[1:]
                reached = [root]
                while reached and len(unseen):
                    close = np.bitwise_count(unseen ^ reached.pop()) <= max_bits
                    found = unseen[close]
                    if len(found):
                        left.append(np.full(len(found), root))
                        right.append(found)
                        reached.extend(found)
                        unseen = unseen[~close]
        return pd.DataFrame({"u": np.concatenate(left), "v": np.concatenate(right)})

    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = np.ones(len(rows), dtype=bool)
        for c in ORDER:
            last &= (rows[c] == rows[c].iloc[-1]).to_numpy()
        done = len(rows) - int(last.sum())
        rest = rows.iloc[done:].reset_index(drop=True)
        if done:
            yield links(rows.iloc[:done])
    if rest is not None and len(rest):
        yield links(rest)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (u, v) that connect all distinct fingerprints within ``max_bits`` (at most 3).

    Chains of links reach exactly the fingerprints that chains of near pairs reach, with one
    link per fingerprint and key instead of one per pair.  A key shared by more than ``block``
    fingerprints is cut into blocks, and every two blocks meet in a task of their own.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find differences of at most {MAX_BITS} bits")
    keys = prints.select("fingerprint", _chain_keys())
    shared = keys.groupBy("pattern", "key").agg(F.count("*").alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    met = (
        keys.join(shared, ["pattern", "key"])
        .withColumns({"blocks": blocks, "own": own})
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "fingerprint", "pattern", "key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")
        )
    )
    return (
        met.repartition(*ORDER)
        .sortWithinPartitions(*ORDER)
        .mapInPandas(lambda batches: _linked(batches, max_bits), "u long, v long")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that a chain of fingerprints within ``max_bits``
    reaches.  Documents with equal fingerprints are one node of that graph, however many.
    """
    prints = storage.materialize(with_fingerprints(docs, shingle), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = storage.materialize(near_links(firsts.select("fingerprint"), max_bits), "near")
    ends = linked.select(F.col("u").alias("id")).union(linked.select("v")).distinct()
    member = connected_components(linked, ends).withColumnRenamed("id", "fingerprint")
    groups = firsts.join(member, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(
        groups.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint"
    ).select("doc_id", "fingerprint", "component_id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def first_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their near-duplicate group.

    Rows that repeat both id and text stay once.  A row without an id names no group, so it is
    compared with nothing but its own repeats.
    """
    first, body = spare_names(docs, "first", "body")
    firsts = near_duplicate_groups(docs).select(F.col("component_id").alias(first)).distinct()
    return (
        docs.join(firsts, F.col("doc_id") == F.col(first), "left")
        .filter(F.col(first).isNotNull() | F.col("doc_id").isNull())
        .withColumn(body, F.xxhash64("text"))
        .dropDuplicates(["doc_id", body])
        .select(*docs.columns)
    )
