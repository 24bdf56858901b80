"""Document fingerprints from closed syncmers of words.

Of all runs of ``K`` words, a closed syncmer is one whose smallest-hashing inner word
stands at its start or end.  That depends on the run alone, so the same passage yields
the same anchors wherever it stands, and an edit disturbs only the anchors that it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestream.llm.common import spare_names, words

K = 3
SIZE = 64

#: Letters of scripts that put no blanks between words; each counts as a word.
UNSPACED = "([\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff])"


def with_anchors(docs: DataFrame, text: str = "text", name: str = "anchors") -> DataFrame:
    """``docs`` with ``name``: one entry per run of ``K`` words of ``text``, by its first word.

    The entry is the run's hash if the run is a closed syncmer, else NULL.  Its index is the
    place in words, so anchors that two texts share also show where the shared passage stands
    in each.  A text of one to ``K`` words is a single anchor; NULL, empty and blank texts
    have none.
    """
    (inner,) = spare_names(docs, "inner")
    spaced = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), UNSPACED, " $1 ")
    staged = docs.withColumn(inner, F.transform(words(spaced), lambda w: F.xxhash64(w)))
    size = F.size(inner)
    # The middle word must not be the only smallest of the three.
    runs = F.transform(
        F.slice(inner, F.lit(1), F.greatest(size - (K - 1), F.lit(0))),
        lambda first, i: F.when(
            (size == K) | (F.least(first, F.get(inner, i + 2)) <= F.get(inner, i + 1)),
            F.xxhash64(first, F.get(inner, i + 1), F.get(inner, i + 2)),
        ),
    )
    short = F.transform(F.slice(inner, 1, 1), lambda _: F.xxhash64(inner))
    return staged.withColumn(name, F.when(size >= K, runs).otherwise(short)).drop(inner)


def with_links(docs: DataFrame, anchors: str = "anchors", name: str = "links") -> DataFrame:
    """``docs`` with ``name``: the distinct hashes of each anchor with the next and their distance.

    Two texts share a link where both have the same two anchors equally far apart, so scattered
    equal phrases do not count as a shared passage.  A text's last anchor is linked to its end.
    """
    (found,) = spare_names(docs, "found")
    places = F.transform(anchors, lambda h, i: F.when(h.isNotNull(), F.struct(i.alias("place"), h.alias("hash"))))
    staged = docs.withColumn(found, F.array_compact(places))
    links = F.transform(
        found,
        lambda a, i: F.xxhash64(a.hash, F.get(found, i + 1).place - a.place, F.get(found, i + 1).hash),
    )
    return staged.withColumn(name, F.array_distinct(links)).drop(found)


def shared_links(a: Column, b: Column) -> Column:
    """Share of the links of two texts that both have, from 0 to 1; without any they are alike."""
    return F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))), F.lit(1.0))


def fingerprint(anchors: Column, size: int = SIZE) -> Column:
    """The ``size`` smallest distinct anchor hashes, as a sorted array of bounded length."""
    return F.slice(F.sort_array(F.array_distinct(F.array_compact(anchors))), 1, size)


def as_text(prints: Column) -> Column:
    """A fingerprint as hexadecimal text, 16 digits for each anchor."""
    return F.array_join(F.transform(prints, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def likeness(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of anchors that two fingerprints' texts have in common, from 0 to 1.

    Among the smallest hashes of both together, the share found in both: an unbiased sample of
    their union.  Two texts without anchors are alike.
    """
    both = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    common = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.coalesce(F.try_divide(common, F.size(both)), F.lit(1.0))
