"""Item-pair scores: shared genres within a release year, and co-rating statistics.

Co-rating pairs come from each member's list of ratings.  A list goes to every block of items in
which the member rated one, and a task sums the pairs of one block over one part of the members.
So a pair leaves the tasks as a few partial sums instead of a row for every member who rated both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestream.operators.dedup import top_k_per_group

# A task sums the pairs of one block of items over one part of the users.  A list is sent once per
# block and a pair leaves once per part, so both are few.  The number of blocks is prime, so that
# ids with a common step are still dealt to all of them.
ITEM_BLOCKS, USER_PARTS = 13, 4
HELD_RATINGS, PAIRS_AT_ONCE = 16_000_000, 1_000_000


def shared_genre_pairs(films: DataFrame) -> DataFrame:
    """Films released the same calendar year that share a genre, in both orders, scored by the
    number of distinct shared genres (films with NULL or empty genres take no part)."""
    tagged = films.filter(F.col("release_date").isNotNull()).select(
        "film_id",
        F.year("release_date").alias("year"),
        F.explode(F.array_distinct("genres")).alias("genre"),
    ).filter(F.col("genre").isNotNull())
    a = tagged.select(F.col("film_id").alias("item_id"), "year", "genre")
    b = tagged.select(F.col("film_id").alias("candidate_id"), "year", "genre")
    # Output-sensitive: each joined row is one shared genre of an output pair, so the join
    # emits at most (distinct genres per film) rows per result row.
    return (
        a.join(b, ["year", "genre"])
        .filter(F.col("item_id") != F.col("candidate_id"))
        .groupBy("item_id", "candidate_id")
        .agg(F.count(F.lit(1)).cast("int").alias("similarity"))
    )


def co_rating_stats(
    ratings: DataFrame, user: str = "user_id", item: str = "film_id", value: str | None = "rating"
) -> DataFrame:
    """For every item pair ``a < b`` rated by a common user: ``common_raters``, ``dot``
    (sum of ra * rb) and the sums of squares of each side over the common users.

    Without a ``value`` column the common users are counted and nothing else is summed.
    """
    sums = partial_pair_sums(ratings, user, item, value)
    totals = [F.sum(c).alias(c) for c in sums.columns[2:]]
    return sums.repartition("a", "b").groupBy("a", "b").agg(*totals)


def partial_pair_sums(
    ratings: DataFrame, user: str = "user_id", item: str = "film_id", value: str | None = "rating"
) -> DataFrame:
    """The columns of :func:`co_rating_stats` with a few rows per pair, which add up to its sums."""
    fields = [F.col(item).cast("long").alias("i")] + ([F.col(value).alias("r")] if value else [])
    rated = ratings.filter(F.col(user).isNotNull() & F.col(item).isNotNull()).select(F.col(user).alias("_u"), F.struct(*fields).alias("_x"))
    lists = rated.groupBy("_u").agg(F.sort_array(F.collect_list("_x")).alias("_x")).select(
        F.pmod(F.xxhash64("_u"), F.lit(USER_PARTS)).alias("part"),
        F.col("_x.i").alias("items"),
        *([F.col("_x.r").alias("ratings")] if value else []),
    )
    blocks = F.array_distinct(F.transform("items", lambda i: F.pmod(i, F.lit(ITEM_BLOCKS))))
    # The number is given because lists are small beside the pairs they make: merged by size,
    # they would meet in a few tasks.
    dealt = lists.withColumn("block", F.explode(blocks)).repartition(ITEM_BLOCKS * USER_PARTS, "block", "part")
    sums = "a long, b long, common_raters long" + (", dot double, saa double, sbb double" if value else "")
    return dealt.drop("part").mapInArrow(_pair_sums, sums)


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the pairs of a task's lists, some millions of ratings at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch["items"].flatten())
        if size >= HELD_RATINGS:
            yield from _sums_of(pa.Table.from_batches(held))
            held, size = [], 0
    if held:
        yield from _sums_of(pa.Table.from_batches(held))


def positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of each run, one run after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def cuts(keys: np.ndarray, sizes: np.ndarray, most: int = PAIRS_AT_ONCE) -> np.ndarray:
    """Where to split sorted ``keys`` so that a part has one key and about ``most`` in size."""
    return np.flatnonzero((np.diff(keys) != 0) | (np.diff(np.cumsum(sizes) // most) != 0)) + 1


def _sums_of(lists: pa.Table) -> Iterator[pa.RecordBatch]:
    lengths = pc.list_value_length(lists["items"]).to_numpy()
    coded = pa.concat_arrays(pc.list_flatten(lists["items"]).chunks).dictionary_encode()
    ids, item = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    rated = pc.list_flatten(lists["ratings"]).to_numpy() if "ratings" in lists.column_names else None
    # Lists are sorted: an item's pairs are made with what follows it in the list.
    block = np.repeat(lists["block"].to_numpy().astype("int16"), lengths)
    own = np.flatnonzero((ids % ITEM_BLOCKS).astype("int16")[item] == block)
    own = own[np.argsort(item[own], kind="stable")]
    ends = np.cumsum(lengths)
    n = ends[np.searchsorted(ends, own, side="right")] - own - 1
    own, n = own[n > 0], n[n > 0]
    edges = cuts(item[own], n)
    for at, n in zip(np.split(own, edges), np.split(n, edges), strict=True):
        if not len(at):
            continue
        after = positions(at + 1, n)
        b, others = item[after], ids
        if len(b) < len(ids):
            found, b = np.unique(b, return_inverse=True)
            others = ids[found]
        sums = [np.bincount(b, minlength=len(others))]
        if rated is not None:
            ra, rb = np.repeat(rated[at].astype("float64"), n), rated[after].astype("float64")
            sums += [np.bincount(b, w, len(others)) for w in (ra * rb, ra * ra, rb * rb)]
        a = ids[item[at[0]]]
        kept = np.flatnonzero((sums[0] > 0) & (others != a))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (np.full(len(kept), a), others[kept], *(s[kept] for s in sums))],
            ["a", "b", "common_raters", "dot", "saa", "sbb"][: 2 + len(sums)],
        )


def cosine_pairs(stats: DataFrame, min_common: int = 10) -> DataFrame:
    """Cosine similarity over common raters, both orders, for pairs with enough common raters."""
    kept = stats.filter(F.col("common_raters") >= min_common).select(
        "a", "b", "common_raters", (F.col("dot") / (F.sqrt("saa") * F.sqrt("sbb"))).alias("similarity")
    )
    orders = F.array(
        F.struct(F.col("a").alias("item_id"), F.col("b").alias("candidate_id")),
        F.struct(F.col("b").alias("item_id"), F.col("a").alias("candidate_id")),
    )
    return kept.select(F.explode(orders).alias("_p"), "common_raters", "similarity").select(
        "_p.item_id", "_p.candidate_id", "common_raters", "similarity"
    )


def nearest_neighbours(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most similar candidates of each item (ties: more common raters, smaller id)."""
    order = [F.col("similarity").desc(), F.col("common_raters").desc(), F.col("candidate_id").asc()]
    return top_k_per_group(pairs, ["item_id"], order, k).select("item_id", "rank", "candidate_id", "similarity")
