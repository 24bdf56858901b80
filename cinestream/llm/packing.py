"""Packing tokenised documents into training windows beside lexically related ones.

Documents are put in an order that keeps related ones together, and the order is cut into shards
of a fixed size, so the work grows in line with the corpus.  Each shard has a BM25 inverted index
with corpus-wide term weights.  A window starts with a seed, the document that reaches into it,
and is filled with the unused documents that the index ranks best for the seed.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestream import storage
from cinestream.sources.tables import read_table

WINDOW = 2048
END = 1
#: A shard ends at this number of documents or ids, whichever comes first.
SHARD_DOCS, SHARD_IDS = 2048, 1 << 23
K1, B = 1.2, 0.75
#: Terms in a greater share of a shard's documents have a row of weights instead of postings.
COMMON = 0.08
#: The order of topics is fitted on about this many documents, by their commonest terms.
SAMPLED_DOCS, SAMPLED_TERMS = 4096, 4096
#: Halvings of the sample; 2 to this power topics.
TOPIC_BITS = 8

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

#: The same for texts in which no run of blanks precedes a word; without look-ahead it is much faster.
PLAIN_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
BLANKS = re.compile(r"\s\s\S")

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


@lru_cache(maxsize=4)
def encoder(path: str, split: str = SPLIT) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a ``tokenizers`` JSON file, loaded once per process.

    Its ids are those of the ``tokenizers`` library with special tokens read as plain text, at
    several times the speed.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"] for t in spec["added_tokens"]}
    # The file spells bytes as letters: printable ones as themselves, the rest from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=split, mergeable_ranks=ranks, special_tokens={})


def encoded(text: str, path: str) -> list[int]:
    """The ids of ``text`` without special tokens."""
    return encoder(path, SPLIT if BLANKS.search(text) else PLAIN_SPLIT).encode_ordinary(text)


def id_type(tokenizer: str) -> str:
    """The narrowest little-endian integer type that holds every id of the vocabulary."""
    return "<u2" if encoder(tokenizer).n_vocab <= 1 << 16 else "<u4"


class Topics:
    """Numbers for texts, so that texts with similar terms mostly share one or have close ones.

    A sample's terms give principal components; halving the sample at its median along each in
    turn gives a tree, and a text's number is the path that it takes down that tree.
    """

    def __init__(self, sample: list[np.ndarray], vocabulary: int):
        known = np.bincount(np.concatenate([*sample, [END]]), minlength=vocabulary)
        terms = np.sort(np.argsort(-known, kind="stable")[:SAMPLED_TERMS])
        idf = np.log1p(len(sample) / np.maximum(known[terms], 1))
        rows = np.zeros((max(len(sample), 1), len(terms)), dtype=np.float32)
        for row, found in zip(rows, sample):
            row[np.isin(terms, found, assume_unique=True)] = 1
        rows *= idf / np.sqrt(np.maximum((rows * idf**2).sum(axis=1, keepdims=True), 1e-9))
        rows -= rows.mean(axis=0)
        axes = np.random.default_rng(3).normal(size=(len(terms), TOPIC_BITS)).astype(np.float32)
        for _ in range(12):
            axes = np.linalg.qr(rows.T @ (rows @ axes))[0]
        self.axes = np.zeros((vocabulary, TOPIC_BITS), dtype=np.float32)
        self.axes[terms] = axes * idf[:, None]
        self.squares = np.zeros(vocabulary, dtype=np.float32)
        self.squares[terms] = idf**2
        self.medians = np.zeros(1 << TOPIC_BITS, dtype=np.float32)
        places = np.array([self._place(t) for t in sample]).reshape(-1, TOPIC_BITS)
        nodes = np.ones(len(sample), dtype=np.int64)
        for bit in range(TOPIC_BITS):
            for node in np.unique(nodes):
                self.medians[node] = np.median(places[nodes == node, bit])
            nodes = 2 * nodes + (places[:, bit] > self.medians[nodes])

    def _place(self, terms: np.ndarray) -> np.ndarray:
        return self.axes[terms].sum(axis=0) / np.sqrt(max(self.squares[terms].sum(), 1e-9))

    def __call__(self, terms: np.ndarray) -> int:
        node = 1
        for at in self._place(terms):
            node = 2 * node + int(at > self.medians[node])
        return node


def fitted_topics(docs: DataFrame, tokenizer: str) -> Topics:
    """Topics from a sample of about ``SAMPLED_DOCS`` documents."""

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"terms": [np.unique(encoded(t or "", tokenizer)).astype("<u4").tobytes() for t in batch["text"]]})

    share = min(1.0, SAMPLED_DOCS / max(docs.count(), 1))
    rows = docs.select("text").sample(share, seed=5).mapInPandas(terms, "terms binary").collect()
    return Topics([np.frombuffer(r.terms, "<u4") for r in rows], encoder(tokenizer).n_vocab)


def sketch(ids: np.ndarray) -> int:
    """The least hash of two ids in a row, which most nearly equal texts share."""
    if len(ids) < 2:
        return 0
    pairs = (ids[:-1].astype(np.uint64) << np.uint64(32)) | ids[1:]
    pairs *= np.uint64(0x9E3779B97F4A7C15)
    pairs ^= pairs >> np.uint64(29)
    pairs *= np.uint64(0xBF58476D1CE4E5B9)
    return int(pairs.min() >> np.uint64(1))


def tokenised(docs: DataFrame, tokenizer: str, topics: Topics, end: int = END) -> DataFrame:
    """(place, doc_id, ids, topic, sketch) of every row; ``place`` is unique once stored.

    ``ids`` are of type ``id_type`` with ``end`` after them; a NULL or empty text has the end id
    alone.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kind = id_type(tokenizer)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = np.array([*encoded(text or "", tokenizer), end], dtype=kind)
                rows.append((ids.tobytes(), topics(np.unique(ids)), sketch(ids)))
            found = pd.DataFrame(rows, columns=["ids", "topic", "sketch"])
            found.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            yield found

    rows = docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary, topic int, sketch long")
    return rows.select(F.monotonically_increasing_id().alias("place"), "*")


def term_weights(tokens: DataFrame, kind: str) -> tuple[np.ndarray, float]:
    """The BM25 weight of every id over all of ``tokens``, and the mean number of ids.

    Each task adds up its own counts first, so the result has one number per vocabulary entry.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, docs, size = np.zeros(1 << 16, dtype=np.int64), 0, 0
        for batch in batches:
            for ids in batch["ids"]:
                terms = np.unique(np.frombuffer(ids, kind))
                if terms[-1] >= len(found):
                    found = np.pad(found, (0, int(terms[-1]) + 1 - len(found)))
                found[terms] += 1
                size += len(ids) // np.dtype(kind).itemsize
            docs += len(batch)
        terms = np.flatnonzero(found)
        yield pd.DataFrame({"term": [-2, -1, *terms], "n": [docs, size, *found[terms]]})

    rows = tokens.select("ids").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n"))
    sums = {r[0]: r[1] for r in rows.collect()}
    docs, size = sums.pop(-2, 0), sums.pop(-1, 0)
    frequencies = np.zeros(max(sums, default=-1) + 1, dtype=np.int64)
    frequencies[list(sums)] = list(sums.values())
    return np.log1p((docs - frequencies + 0.5) / (frequencies + 0.5)), size / max(docs, 1)


class Index:
    """A BM25 inverted index over the documents of one shard, given as their ids."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_size: float):
        self.size = len(docs)
        found = [np.unique(ids, return_counts=True) for ids in docs]
        self.terms = [terms for terms, _ in found]
        owners = np.repeat(np.arange(self.size), [len(t) for t in self.terms])
        terms, counts = (np.concatenate(column) for column in zip(*found))
        longer = K1 * (1 - B + B * np.array([len(ids) for ids in docs]) / mean_size)
        weights = idf[terms] * counts * (K1 + 1) / (counts + longer[owners])
        order = np.argsort(terms, kind="stable")
        self.owners, self.weights = owners[order], weights[order].astype(np.float32)
        self.starts = np.searchsorted(terms[order], np.arange(len(idf) + 1))
        frequencies = np.diff(self.starts)
        common = np.flatnonzero(frequencies > COMMON * self.size)
        self.row = np.full(len(idf), -1)
        self.row[common] = np.arange(len(common))
        self.common = np.zeros((len(common), self.size), dtype=np.float32)
        rows = np.repeat(self.row, frequencies)
        dense = rows >= 0
        self.common[rows[dense], self.owners[dense]] = self.weights[dense]
        self.wanted = np.arange(self.size)

    def keep(self, wanted: np.ndarray) -> None:
        """Score only the documents ``wanted`` from now on, some of those scored so far."""
        self.common = np.compress(np.isin(self.wanted, wanted, assume_unique=True), self.common, axis=1)
        self.wanted = wanted

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """The BM25 score of every document in ``wanted`` for all of the distinct ``terms``."""
        rows = self.row[terms]
        terms = terms[rows < 0]
        starts = self.starts[terms]
        lengths = self.starts[terms + 1] - starts
        # All postings of all rarer terms, one after the other.
        at = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        rare = np.bincount(self.owners[at], self.weights[at], self.size)
        return rare[self.wanted] + self.common[rows[rows >= 0]].sum(axis=0)


class Filler:
    """Fills windows shard by shard; the last window of a shard goes on in the next one."""

    def __init__(self, idf: np.ndarray, mean_size: float, window: int):
        self.idf, self.mean_size, self.window = idf, mean_size, window
        self.filled = 0
        self.seed: np.ndarray | None = None

    def order(self, docs: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        """(document, where its first id goes) for each of ``docs``, in the order of packing."""
        index = Index(docs, self.idf, self.mean_size)
        unused = np.ones(len(docs), dtype=bool)
        first = 0
        while first < len(docs):
            if self.seed is None:
                ranked = [first]
            else:
                left = np.flatnonzero(unused[index.wanted])
                if 4 * len(left) < 3 * len(index.wanted):
                    index.keep(index.wanted[left])
                    left = np.arange(len(left))
                ranked = self._ranked(index.scores(self.seed)[left], index.wanted[left])
            for doc in ranked:
                unused[doc] = False
                yield doc, self.filled
                before = self.filled // self.window
                self.filled += len(docs[doc])
                if self.seed is None or self.filled // self.window > before:
                    self.seed = index.terms[doc] if self.filled % self.window else None
                    break
            while first < len(docs) and not unused[first]:
                first += 1

    @staticmethod
    def _ranked(scores: np.ndarray, docs: np.ndarray) -> Iterator[int]:
        """``docs`` by falling score; few are sorted unless more are needed."""
        few = 16
        if len(docs) > few:
            best = np.argpartition(-scores, few)[:few]
            yield from docs[best[np.argsort(-scores[best], kind="stable")]].tolist()
            rest = np.ones(len(docs), dtype=bool)
            rest[best] = False
            docs, scores = docs[rest], scores[rest]
        yield from docs[np.argsort(-scores, kind="stable")].tolist()


def _shards(batches: Iterator[pd.DataFrame], kind: str) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    names, docs, size = [], [], 0
    for batch in batches:
        for name, ids in zip(batch["doc_id"].astype("Int64"), batch["ids"]):
            names.append(name)
            docs.append(np.frombuffer(ids, kind))
            size += len(docs[-1])
            if len(docs) == SHARD_DOCS or size >= SHARD_IDS:
                yield names, docs
                names, docs, size = [], [], 0
    if docs:
        yield names, docs


def pack(tokens: DataFrame, kind: str, window: int = WINDOW) -> DataFrame:
    """Pieces of ``tokens`` laid into sequences of at most ``window`` ids; see ``PIECES``.

    ``tokens`` is a stored table of ``tokenised`` rows with ids of type ``kind``; those of the
    pieces are 32-bit little-endian.  Every id lies in exactly one piece.  Each task fills all
    its sequences but the last.
    """
    idf, mean_size = term_weights(tokens, kind)

    def laid(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filler = Filler(idf, mean_size, window)
        task = TaskContext.get().partitionId() << 33
        for names, docs in _shards(batches, kind):
            rows = []
            for doc, at in filler.order(docs):
                ids, first = docs[doc], 0
                while first < len(ids):
                    sequence, offset = divmod(at + first, window)
                    length = min(window - offset, len(ids) - first)
                    part = ids[first : first + length].astype("<u4").tobytes()
                    rows.append((names[doc], first, length, part, len(ids), task + sequence, offset))
                    first += length
            pieces = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
            yield pieces.astype({"doc_id": "Int64"})

    order = ["topic", "sketch", "place"]
    return tokens.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids").mapInPandas(laid, PIECES)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenise ``docs`` once, store the ids and pack them."""
    tokenizer = tokenizer or default_tokenizer()
    topics = fitted_topics(docs, tokenizer)
    return pack(storage.materialize(tokenised(docs, tokenizer, topics), "tokens"), id_type(tokenizer))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed, each piece with a checksum of its ids in place of the ids."""
    return _summed(packed(read_table(spark, data_dir, "documents")))


def packed_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` packed into sequences, each piece with its ids."""
    return packed(docs)


def _summed(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
