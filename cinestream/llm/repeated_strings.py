"""Removal of long repeated byte strings, found with suffix arrays over anchored suffixes.

Every string of ``length`` bytes has an anchor: the 100-byte piece in it with the smallest
hash.  Equal strings have equal anchors, so a suffix array is needed only over the suffixes
that start at anchors, and it falls apart into one small array per anchor.  Each is scanned
with a stack for its common-prefix intervals.  An interval whose members also agree to the
left, up to where their left extensions differ, is a maximal repeat with all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestream import storage
from cinestream.sources.tables import read_table

LENGTH = 400
PIECE = 100
SEGMENT = 1 << 17
#: An anchor with more different surroundings than this is counted string by string instead.
MOST_CONTEXTS = 2048

CONTEXTS = "doc_id long, body long, anchor long, context binary, lead int, extra int, starts binary"


@lru_cache(maxsize=1)
def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random numbers for the bytes, and the powers of an odd base and of its inverse."""
    random = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    base = 0x9E3779B97F4A7C15
    powers = np.full(size, base, dtype=np.uint64)
    inverse = np.full(size, pow(base, -1, 1 << 64), dtype=np.uint64)
    powers[0] = inverse[0] = 1
    return random, np.cumprod(powers), np.cumprod(inverse)


def anchors(data: bytes, length: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """(anchor, first, last): the strings starting from ``first`` to ``last`` share an anchor."""
    pieces = length - PIECE + 1
    random, powers, inverse = _tables(SEGMENT + length)
    for begin in range(0, len(data) - length + 1, SEGMENT):
        part = np.frombuffer(data, np.uint8, min(SEGMENT + length - 1, len(data) - begin), begin)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(random[part] * powers[: len(part)], out=sums[1:])
        mixed = (sums[PIECE:] - sums[:-PIECE]) * inverse[: len(part) - PIECE + 1]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        # The place in the low bits makes the first of equal pieces the smallest.
        least = (mixed & ~np.uint64(0xFFFFFF)) | np.arange(len(mixed), dtype=np.uint64)
        width = 1
        while 2 * width <= pieces:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < pieces:
            least = np.minimum(least[: width - pieces], least[pieces - width :])
        at = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        firsts = np.flatnonzero(np.diff(at, prepend=-1))
        lasts = np.append(firsts[1:], len(at)) - 1
        for anchor, first, last in zip(at[firsts].tolist(), firsts.tolist(), lasts.tolist()):
            yield begin + anchor, begin + first, begin + last


def _contexts(length: int):
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in CONTEXTS.split(", ")]
        for batch in batches:
            rows = []
            for doc_id, body, data in batch.itertuples(index=False, name=None):
                places: dict[tuple, list[int]] = {}
                for anchor, first, last in anchors(data, length):
                    key = xxhash.xxh3_64_intdigest(data[anchor : anchor + PIECE])
                    context = xxhash.xxh3_128_digest(data[first : last + length])
                    places.setdefault((key, context, anchor - first, last - first), []).append(first)
                for (key, context, lead, extra), starts in places.items():
                    key -= (key >> 63) << 64
                    rows.append((doc_id, body, key, context, lead, extra, np.array(starts, ">i4").tobytes()))
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return found


def common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def prefix_intervals(suffixes: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """(depth, first, last) of every common-prefix interval of sorted ``suffixes``.

    The members of an interval share exactly ``depth`` bytes, and no neighbour shares as many.
    """
    stack = [(0, 0)]
    for i in range(1, len(suffixes) + 1):
        shared = common_prefix(suffixes[i - 1], suffixes[i]) if i < len(suffixes) else 0
        first = i - 1
        while stack and stack[-1][0] > shared:
            depth, first = stack.pop()
            yield depth, first, i - 1
        if not stack or stack[-1][0] < shared:
            stack.append((shared, first))


def maximal_repeats(
    contexts: list[tuple[bytes, int]], length: int = LENGTH
) -> Iterator[tuple[int, int, int]]:
    """(member, from, to): where each of ``contexts`` repeats a string of another one.

    A context is its bytes and the place of the anchor in them; all share the anchor's piece.
    """
    order = sorted(range(len(contexts)), key=lambda i: contexts[i][0][contexts[i][1] :])
    rights = [contexts[i][0][contexts[i][1] :] for i in order]
    lefts = [contexts[i][0][: contexts[i][1]][::-1] for i in order]
    for depth, first, last in prefix_intervals(rights):
        members = sorted(range(first, last + 1), key=lefts.__getitem__)
        shared = [common_prefix(lefts[a], lefts[b]) for a, b in zip(members, members[1:])]
        for i, member in enumerate(members):
            left = max(shared[max(0, i - 1) : i + 1])
            if left + depth >= length:
                anchor = contexts[order[member]][1]
                yield order[member], anchor - left, anchor + depth


def _repeats(length: int):
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def scanned(rows: list[tuple]) -> list[tuple]:
            repeats = maximal_repeats([(data, lead) for _, _, lead, data in rows], length)
            return [(rows[i][0], rows[i][1], start, end) for i, start, end in repeats]

        waiting: list[tuple] = []
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False, name=None):
                if waiting and waiting[0][0] != row[0]:
                    out += scanned(waiting)
                    waiting = []
                waiting.append(row)
            yield pd.DataFrame(out, columns=["anchor", "context", "start", "end"])
        if waiting:
            yield pd.DataFrame(scanned(waiting), columns=["anchor", "context", "start", "end"])

    return found


def _strings(length: int):
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for anchor, context, _, data in batch.itertuples(index=False, name=None):
                starts = range(len(data) - length + 1)
                digests = [xxhash.xxh3_128_digest(data[s : s + length]) for s in starts]
                yield pd.DataFrame({"anchor": anchor, "context": [context] * len(starts), "start": starts, "string": digests})

    return found


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, body, start, end): bytes of ``texts`` (doc_id, body, data) in repeated strings.

    Spans may overlap.  Surroundings of an anchor that occur twice as a whole are settled by
    counting; only those that differ somewhere are fetched and compared byte by byte.
    """
    every = storage.materialize(texts.mapInPandas(_contexts(length), CONTEXTS), "contexts")
    times = (F.length("starts") / 4).cast("long")
    shared = every.groupBy("anchor").agg(F.sum(times).alias("n")).filter("n > 1").select("anchor")
    rows = storage.materialize(every.join(shared, "anchor"), "shared")
    start = F.expr("min(struct(doc_id, body, starts)) AS place")
    kinds = storage.materialize(
        rows.groupBy("anchor", "context", "lead", "extra").agg(F.sum(times).alias("n"), start), "kinds"
    )
    whole = kinds.filter("n > 1").select(
        "anchor", "context", F.lit(0).alias("start"), (F.col("extra") + length).alias("end")
    )
    differing = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    first = F.expr("conv(hex(substring(place.starts, 1, 4)), 16, 10)").cast("int")
    wanted = kinds.join(differing, "anchor").select(
        "anchor", "context", "lead", "extra", "kinds", "place.doc_id", "place.body", first.alias("first")
    )
    surroundings = storage.materialize(
        texts.join(
            wanted.withColumnRenamed("doc_id", "of").withColumnRenamed("body", "b"),
            F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("body") == F.col("b")),
        )
        .select(
            "anchor",
            "context",
            "lead",
            F.expr(f"substring(data, first + 1, extra + {length})").alias("data"),
            "kinds",
        )
        .dropDuplicates(["anchor", "context"]),
        "surroundings",
    )
    few = surroundings.filter(F.col("kinds") <= MOST_CONTEXTS).drop("kinds")
    many = surroundings.filter(F.col("kinds") > MOST_CONTEXTS).drop("kinds")
    schema = "anchor long, context binary, start int, end int"
    scanned = few.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_repeats(length), schema)
    strings = many.repartition("anchor", "context").mapInPandas(
        _strings(length), "anchor long, context binary, start int, string binary"
    )
    twice = strings.groupBy("string").count().filter("count > 1").select("string")
    counted = strings.join(twice, "string").select(
        "anchor", "context", "start", (F.col("start") + length).alias("end")
    )
    spans = whole.unionByName(scanned).unionByName(counted)
    return rows.join(spans, ["anchor", "context"]).select("doc_id", "body", "starts", "start", "end")


def without_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``.

    ``kept`` is the UTF-8 text without each byte that lies in a string of ``length`` bytes
    starting anywhere else too, in the same text or another.  Rows that repeat each other are
    copies, so nothing of them stays if they are long enough.  A NULL text is empty.
    """
    texts = docs.select(
        "doc_id", F.xxhash64("text").alias("body"), F.coalesce("text", F.lit("")).cast("binary").alias("data")
    )
    spans = (
        repeated_spans(texts, length)
        .groupBy(F.col("doc_id").alias("of"), F.col("body").alias("b"))
        .agg(F.collect_set(F.struct("starts", "start", "end")).alias("spans"))
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, data, spans in batch.itertuples(index=False, name=None):
                removed = np.zeros(len(data) + 1, dtype=np.int32)
                for span in spans if spans is not None else ():
                    starts = np.frombuffer(span["starts"], ">i4")
                    np.add.at(removed, starts + span["start"], 1)
                    np.add.at(removed, starts + span["end"], -1)
                gone = np.cumsum(removed[:-1]) > 0
                n_spans = int(np.count_nonzero(gone & ~np.concatenate([[False], gone[:-1]]))) if len(gone) else 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((doc_id, len(data), int(gone.sum()), n_spans, kept))
            table = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
            yield table.astype({"doc_id": "Int64"})

    return (
        texts.join(spans, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("body") == F.col("b")), "left")
        .select("doc_id", "data", "spans")
        .mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: what repeated strings took away, and a checksum of what is left."""
    return without_repeated_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
