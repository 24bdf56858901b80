"""Repeated lines and passages removed by hashing lines and the sentences in them.

Each unit is normalised and hashed, and only digests travel.  The first occurrence, by document
and place, stays.  Later ones of a whole line go.  Later ones of sentences go if they stand in a
long enough run, so that a passage is found inside other lines too, while a stock sentence within
a line stays.  Removed spans keep their original offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestream import storage
from cinestream.llm.common import word_count
from cinestream.sources.tables import read_table

#: A unit ends with a line break, or with a sentence mark and blanks, which belong to it.
UNIT = r"[^\n]*?(?:[.!?]+[ \t]+|\n\s*|$)"
MIN_RUN_WORDS = 25


def lines(text: str = "text") -> Column:
    """The lines of a text with their line breaks, which together are the text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"(?<=\n)"), "")


def sentences(text: str = "text") -> Column:
    """The lines and sentences of a text, which together are the text; none if NULL or empty."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT), F.lit(0))
    return F.array_remove(found, "")


def repeated_runs(docs: DataFrame, units: Column, min_run_words: int) -> DataFrame:
    """(doc_id, body, runs): per document the ranges ``[start, end]`` of ``units`` to remove.

    Units are equal if they have the same letters and digits in lower case.  ``body`` is a hash
    of the text: a document is its id with its text, so rows that repeat both are one document.
    The earliest unit by (doc_id, body, place) is never removed.
    """
    plain = F.trim(F.regexp_replace(F.lower("unit"), r"[^\p{L}\p{M}\p{N}]+", " "))
    hashed = storage.materialize(
        docs.select("doc_id", F.xxhash64("text").alias("body"), F.posexplode(units).alias("place", "unit"))
        .select(
            "doc_id",
            "body",
            "place",
            # What has a letter or digit has a word, so a run of one word or more needs no count.
            (word_count(F.col("unit")) if min_run_words > 1 else F.lit(1)).cast("int").alias("words"),
            F.xxhash64(plain).alias("h1"),
            F.xxhash64(F.lit("second"), plain).alias("h2"),
        ),
        "units",
    )
    # Units without letters and digits are left out here: before, each text would be normalised twice.
    hashed = hashed.filter(F.col("h1") != F.xxhash64(F.lit("")))
    at = F.struct("doc_id", "body", "place")
    # Stored, so that the join can split the rows of a very common unit over many tasks.
    firsts = storage.materialize(
        hashed.groupBy("h1", "h2")
        .agg(F.min(at).alias("first"), F.max(at).alias("last"))
        .filter(~F.col("first").eqNullSafe(F.col("last")))
        .drop("last"),
        "first_units",
    )
    later = (
        hashed.join(firsts, ["h1", "h2"])
        .filter(~at.eqNullSafe(F.col("first")))
        .select("doc_id", "body", "place", "words")
        .distinct()
    )
    in_document = Window.partitionBy("doc_id", "body").orderBy("place")
    return (
        later.withColumn("run", F.col("place") - F.row_number().over(in_document))
        .groupBy("doc_id", "body", "run")
        .agg(F.min("place").alias("start"), F.max("place").alias("end"), F.sum("words").alias("words"))
        .filter(F.col("words") >= min_run_words)
        .groupBy("doc_id", "body")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"))
    )


def _spans(docs: DataFrame, units: Column, min_run_words: int, name: str) -> DataFrame:
    """``docs`` with ``name``: the (start, length) of its repeated runs of ``units`` in characters."""
    runs = repeated_runs(docs, units, min_run_words).select(F.col("doc_id").alias("of"), F.col("body").alias("b"), "runs")
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("b"))

    def size(first: Column | int, n: Column) -> Column:
        return F.char_length(F.array_join(F.slice("units", first, n), ""))

    spans = F.transform("runs", lambda r: F.struct(size(F.lit(1), r.start).alias("start"), size(r.start + 1, r.end - r.start + 1).alias("length")))
    found = docs.join(runs, same, "left").withColumn("units", F.when(F.col("runs").isNotNull(), units))
    return found.withColumn(name, spans).drop("of", "b", "runs", "units")


def _cut(text: str | None, spans: list[tuple[int, int]]) -> tuple[str | None, list[dict[str, int]]]:
    """``text`` without ``spans``, which may overlap, and the spans taken out."""
    removed, kept, at = [], [], 0
    for start, length in sorted(spans):
        end = start + length
        if removed and start <= at:
            removed[-1]["length"] = max(at, end) - removed[-1]["start"]
        else:
            kept.append(text[at:start])
            removed.append({"start": start, "length": length})
        at = max(at, end)
    return (text if text is None or not removed else "".join([*kept, text[at:]])), removed


def without_repeats(docs: DataFrame, min_run_words: int = MIN_RUN_WORDS, min_line_words: int | None = 1) -> DataFrame:
    """(doc_id, text, n_removed, removed) for every row of ``docs``.

    Later occurrences go: of lines in runs of ``min_line_words`` or more, and of sentences in runs
    of ``min_run_words`` or more.  With ``min_line_words`` None only the latter go, which spares short
    stock lines.  ``removed`` lists the spans taken out as (start, length) in
    characters of the original text; ``n_removed`` is their total length.  Other texts, NULL and
    empty ones too, stay as they are.
    """
    none = F.array().cast("array<struct<start:int,length:int>>")
    found = docs.select("doc_id", "text")
    found = found.withColumn("by_line", none) if min_line_words is None else _spans(found, lines(), min_line_words, "by_line")
    found = _spans(found, sentences(), min_run_words, "by_sentence")
    spans = F.concat(F.coalesce("by_line", none), F.coalesce("by_sentence", none))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_cut(text, [(s["start"], s["length"]) for s in own]) for text, own in zip(batch["text"], batch["spans"])]
            removed = [spans for _, spans in rows]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"),
                    "text": [text for text, _ in rows],
                    "n_removed": [sum(s["length"] for s in spans) for spans in removed],
                    "removed": removed,
                }
            )

    schema = "doc_id long, text string, n_removed int, removed array<struct<start:int,length:int>>"
    return found.select("doc_id", "text", spans.alias("spans")).mapInPandas(cut, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier place of the corpus has.

    Short stock lines stay: they are a small part of all repeated text, but many documents have
    one and nothing else in common with others.
    """
    return without_repeats(read_table(spark, data_dir, "documents"), min_line_words=None)
