"""Phrases of two to four words that occur together more often than apart.

Counts come from a weighted de Bruijn graph per language.  Its nodes are three words in a row, its
edges four; two nodes that overlap in two words are joined by an edge that weighs as often as the
four words occur.  An occurrence that a piece of text cuts off counts as an end at the shorter
phrase.  So the count of a shorter phrase is what flows out of it plus what ends there, and each
place of the corpus is counted once, by its longest phrase.

Four words can only be frequent if each pair of neighbours in them is.  A first pass counts pairs
by hash and gives a bitmap of bounded size; other pairs then cut the text as punctuation does.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestream import storage
from cinestream.sources.tables import read_table

LONGEST = 4
MIN_COUNT = 30
#: A phrase goes if a longer one around it has at least this share (in percent) of its count.
COVERED = 80
BEST = 2000
UNKNOWN_LANG = "und"

#: Bytes of text that a task counts at a time.
SLICE = 1 << 21
#: Languages whose texts wait side by side until there is enough to count.
MOST_LANGS = 16
#: The bitmap of frequent pairs has 2 to this power bits (8 MB).  Pairs that share a bit with a
#: frequent one are counted in vain; results are the same.
PAIR_BITS = 26

#: Lower-case A-Z, a blank for the tab, and a full stop for every byte that ends a piece.
FOLDED = bytes(
    ord(".") if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256)
)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """(lang, folded text) in parts of about ``SLICE`` bytes; parts end where pieces do."""
    waiting: dict[str, list[bytes]] = defaultdict(list)
    sizes: dict[str, int] = defaultdict(int)
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            lang, data = UNKNOWN_LANG if lang.as_py() is None else lang.as_py(), (text.as_py() or "").encode().translate(FOLDED)
            start = 0
            while start < len(data):
                end = len(data) if len(data) - start <= 2 * SLICE else data.find(b".", start + SLICE)
                end = len(data) if end < 0 else end
                waiting[lang].append(data[start:end])
                sizes[lang] += end - start
                start = end
                if sizes[lang] >= SLICE:
                    yield lang, b".".join(waiting.pop(lang))
                    sizes[lang] = 0
            if len(waiting) > MOST_LANGS:
                fullest = max(waiting, key=sizes.__getitem__)
                yield fullest, b".".join(waiting.pop(fullest))
                sizes.pop(fullest)
    yield from ((lang, b".".join(parts)) for lang, parts in waiting.items())


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """(lang, distinct words, place of every word among them) of parts of the text.

    Place 0 is a full stop and stands between pieces.
    """
    for lang, data in _texts(batches):
        places = defaultdict(count().__next__)
        found = [b".", *data.replace(b".", b" . ").split(), *[b"."] * LONGEST]
        codes = np.fromiter(map(places.__getitem__, found), np.int64, len(found))
        del found
        yield lang, list(places), codes


def _pair_hashes(lang: str, words: list[bytes], codes: np.ndarray) -> np.ndarray:
    """A hash of every two words in a row, of ``PAIR_BITS`` bits; -1 where a piece ends."""
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    hashes = np.array([xxhash.xxh3_64_intdigest(w, seed) for w in words], dtype=np.uint64)
    first, second = hashes[codes[:-1]], (hashes * np.uint64(0x9E3779B97F4A7C15))[codes[1:]]
    mixed = (first ^ (second >> np.uint64(17))) * np.uint64(0xD6E8FEB86659FD93) + second
    found = (mixed >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
    found[(codes[:-1] == 0) | (codes[1:] == 0)] = -1
    return found


def words_and_pairs(docs: DataFrame, min_count: int) -> DataFrame:
    """(lang, word, pair, n), stored: words and hashed pairs with at least ``min_count`` uses.

    A row without word and pair has the number of all words of ``lang``.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "word", "pair", "n"]
        for lang, words, codes in _slices(batches):
            n = np.bincount(codes)[1:]
            found = pa.array([None, *(w.decode() for w in words[1:])], pa.string())
            langs = pa.array([lang] * len(found), pa.string())
            yield pa.RecordBatch.from_arrays([langs, found, pa.nulls(len(found), pa.int32()), pa.array([n.sum(), *n], pa.int64())], names)
            pairs = _pair_hashes(lang, words, codes)
            pairs, n = np.unique(pairs[pairs >= 0], return_counts=True)
            empty = pa.nulls(len(pairs), pa.string())
            yield pa.RecordBatch.from_arrays([empty, empty, pa.array(pairs.astype(np.int32)), pa.array(n)], names)

    rows = docs.select("lang", "text").mapInArrow(counted, "lang string, word string, pair int, n long")
    sums = rows.groupBy("lang", "word", "pair").agg(F.sum("n").alias("n"))
    return storage.materialize(sums.filter((F.col("n") >= min_count) | (F.col("word").isNull() & F.col("pair").isNull())), "words")


def pair_bitmap(pairs: DataFrame) -> np.ndarray:
    """One bit for each possible ``pair``, set for those in ``pairs``; 2**PAIR_BITS / 8 bytes."""
    bit = F.expr("shiftleft(1L, pair & 63)")
    groups = pairs.groupBy(F.shiftright("pair", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (PAIR_BITS - 6), dtype=np.int64)
    bitmap[groups["at"].to_numpy()] = groups["bits"].to_numpy()
    return bitmap


def phrase_graph(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(lang, phrase, size, n): edges of four words, and two or three words that end a piece.

    Each place of the corpus counts once, for the longest phrase that starts there.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, codes in _slices(batches):
            pairs = _pair_hashes(lang, words, codes)
            linked = (pairs >= 0) & ((shared.value[pairs >> 6] >> (pairs & 63)) & 1 == 1)
            starts = np.flatnonzero(linked)
            third = linked[starts + 1]
            fourth = third & linked[starts + 2]
            left = codes[starts] << 32 | codes[starts + 1]
            right = np.where(third, codes[starts + 2], 0) << 32 | np.where(fourth, codes[starts + 3], 0)
            lefts, left = np.unique(left, return_inverse=True)
            rights, right = np.unique(right, return_inverse=True)
            both, n = np.unique(left << 32 | right, return_counts=True)
            left, right = lefts[both >> 32], rights[both & 0xFFFFFFFF]
            rows = np.stack([left >> 32, left & 0xFFFFFFFF, right >> 32, right & 0xFFFFFFFF], axis=1)
            names = [w.decode() for w in words]
            phrases = [" ".join([names[w] for w in row if w]) for row in rows.tolist()]
            columns = [pa.array([lang] * len(n), pa.string()), pa.array(phrases, pa.string()), pa.array((rows > 0).sum(axis=1), pa.int32()), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "n"])

    rows = docs.select("lang", "text").mapInArrow(edges, "lang string, phrase string, size int, n long")
    return rows.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def _words(k: Column) -> Column:
    """The first ``k`` words of a phrase, or its last ``-k``."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), k)


def phrase_counts(graph: DataFrame, min_count: int) -> DataFrame:
    """(lang, phrase, size, n) for every phrase of 2 to 4 words with at least ``min_count`` uses.

    The count of a node is the flow along its outgoing edges and the ends at it.
    """
    size = F.explode(F.sequence(F.lit(2), "size")).alias("part")
    parts = graph.select("lang", "phrase", size, "n")
    return (
        parts.groupBy("lang", _words(F.col("part")).alias("phrase"), F.col("part").alias("size"))
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def passages(edges: DataFrame) -> DataFrame:
    """(lang, phrase, passage): edges of four words with the unary path that each lies on.

    Two edges belong to one path if the node between them has no other edge.  Paths are followed
    by doubling: in each round every edge learns how its predecessor's predecessor goes on, so a
    path of n edges takes log2(n) rounds.  Edges on a ring have no first edge and are their own
    passage.
    """
    words = F.split("phrase", " ")
    inner = edges.select("lang", "phrase", F.array_join(F.slice(words, 1, 3), " ").alias("node"))
    outer = edges.select("lang", "phrase", F.array_join(F.slice(words, 2, 3), " ").alias("node"))

    def only(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("lang", "node").agg(F.count("*").alias("n"), F.min("phrase").alias(name)).filter("n = 1").drop("n")

    before = only(outer, "before").join(only(inner, "phrase"), ["lang", "node"]).drop("node")
    steps = edges.select("lang", "phrase").join(before, ["lang", "phrase"], "left")
    known = F.col("before").isNull()
    state = storage.RollingState("paths")
    paths = state.store(
        steps.select("lang", "phrase", F.coalesce("before", "phrase").alias("head"), F.when(known, 0).otherwise(1).alias("steps"), known.alias("ends"))
    )
    left, open_paths = -1, paths.filter("not ends").count()
    while open_paths and open_paths != left:
        further = paths.select("lang", F.col("phrase").alias("head"), F.col("head").alias("next"), F.col("steps").alias("more"), F.col("ends").alias("end"))
        paths = state.store(
            paths.join(further, ["lang", "head"]).select(
                "lang",
                "phrase",
                F.when(F.col("ends"), F.col("head")).otherwise(F.col("next")).alias("head"),
                F.when(F.col("ends"), F.col("steps")).otherwise(F.col("steps") + F.col("more")).alias("steps"),
                (F.col("ends") | F.col("end")).alias("ends"),
            )
        )
        left, open_paths = open_paths, paths.filter("not ends").count()
    last = F.struct("steps", F.substring_index("phrase", " ", -1).alias("word"))
    whole = paths.filter("ends").groupBy("lang", "head").agg(F.sort_array(F.collect_list(last)).alias("path"))
    following = F.array_join(F.transform(F.slice("path", 2, F.greatest(F.size("path") - 1, F.lit(0))), lambda s: s.word), " ")
    whole = whole.select("lang", "head", F.rtrim(F.concat_ws(" ", "head", following)).alias("passage"))
    return paths.join(whole, ["lang", "head"], "left").select("lang", "phrase", F.coalesce("passage", "phrase").alias("passage"))


def uncovered(phrases: DataFrame, covered: int = COVERED) -> DataFrame:
    """``phrases`` without those that a longer one contains at least ``covered`` percent of the time."""
    words = F.split("phrase", " ")
    parts = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("size") - 1),
            lambda k: F.transform(F.sequence(F.lit(1), F.col("size") - k + 1), lambda i: F.array_join(F.slice(words, i, k), " ")),
        )
    )
    inside = phrases.filter("size > 2").select("lang", F.explode(parts).alias("phrase"), "n")
    longer = inside.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    share = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("n").cast("decimal(20,0)") * covered
    return phrases.join(longer, ["lang", "phrase"], "left").filter(~F.coalesce(share, F.lit(False))).drop("longer")


def scored(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """``phrases`` with (l, r, score) of their weakest cut; ``parts`` are counts of shorter phrases.

    The score is 2,000,000 times the count of the whole by the counts of both parts, rounded down.
    """
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumns({"first": _words(F.col("cut")), "rest": _words(F.col("cut") - F.col("size"))})
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.expr("2000000 * cast(n as decimal(20,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return cuts.groupBy("lang", "phrase", "size", "n").agg(weakest).select("lang", "phrase", "size", "n", "weakest.*")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, best: int = BEST) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score, passage): the ``best`` phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` the parts at its weakest cut and ``n`` all words of
    the language.  ``passage`` is the longer run of words that a phrase of four words always
    stands in among frequent ones, NULL for shorter phrases.  A NULL lang is ``und``; NULL and
    empty texts have no words.  Equal scores rank by count, then by the phrase's bytes.
    """
    known = words_and_pairs(docs, min_count)
    frequent = pair_bitmap(known.filter("pair is not null"))
    graph = storage.materialize(phrase_graph(docs, frequent), "phrase_graph")
    phrases = storage.materialize(phrase_counts(graph, min_count), "phrases")
    words = known.filter("word is not null").select("lang", F.col("word").alias("phrase"), "n")
    parts = words.union(phrases.filter(F.col("size") < LONGEST).select("lang", "phrase", "n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase"))
    ranked = scored(uncovered(phrases), parts).withColumn("rank", place).filter(F.col("rank") <= best)
    totals = known.filter("word is null and pair is null").select("lang", F.col("n").alias("words"))
    runs = passages(phrases.filter(F.col("size") == LONGEST))
    return (
        ranked.join(totals, "lang")
        .join(runs, ["lang", "phrase"], "left")
        .select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("words").alias("n"), "score", "passage")
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of all documents, by language."""
    return collocations(read_table(spark, data_dir, "documents"))
