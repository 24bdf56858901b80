"""Sums over pairs of films rated by the same members, against adding them up pair by pair."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pyarrow as pa

from cinestream.operators import similarity


def test_pair_sums_match_brute_force(spark):
    rng = random.Random(4)
    # Made-up ratings: film 7 is rated by nearly everyone, ids are sparse and one is negative.
    films = [-3, 7, 8, 12, 9_000_000_000] + [100 * i for i in range(1, 40)]
    lists = {u: {f: rng.randint(1, 5) for f in {7, *rng.sample(films, rng.randrange(1, 25))}} for u in range(90)}
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for own in lists.values():
        for a, b in combinations(sorted(own), 2):
            for i, x in enumerate((1, own[a] * own[b], own[a] ** 2, own[b] ** 2)):
                expected[a, b][i] += x
    rows = [(u, f, r) for u, own in lists.items() for f, r in own.items()]
    got = similarity.co_rating_stats(spark.createDataFrame(rows, "user_id long, film_id long, rating int")).collect()
    assert len(got) == len(expected)
    assert {(r.a, r.b): [r.common_raters, r.dot, r.saa, r.sbb] for r in got} == expected


def test_members_reach_the_shuffle_as_sums(spark):
    # Made-up ratings: all members rate the same forty films, so there are 780 pairs in all.
    rated = spark.range(3000).selectExpr("id AS user_id", "explode(sequence(1L, 40L)) AS film_id", "3 AS rating")
    partial = similarity.partial_pair_sums(rated)
    assert partial.count() <= 780 * similarity.USER_PARTS


def _ratings_received(batches):
    for batch in batches:
        n = [len(batch["items"].flatten())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(n), pa.array(n), pa.array(n), *[pa.array([0.0])] * 3], ["a", "b", "common_raters", "dot", "saa", "sbb"]
        )


def test_lists_are_sent_to_few_tasks(spark, monkeypatch):
    # Made-up ratings: each member rated a hundred films in a row.
    rated = spark.range(200).selectExpr("id AS user_id", "explode(sequence(id, id + 99)) AS film_id", "3 AS rating")
    monkeypatch.setattr(similarity, "_pair_sums", _ratings_received)
    assert similarity.partial_pair_sums(rated).agg({"a": "sum"}).first()[0] <= 15 * 200 * 100


def test_counting_common_raters_needs_no_ratings(spark):
    # Made-up ratings: film 1 and 2 share members 1 and 2, film 2 and 3 share member 2.
    rated = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2), (2, 3)], "user_id long, film_id long")
    got = similarity.co_rating_stats(rated, value=None)
    assert sorted(map(tuple, got.collect())) == [(1, 2, 2), (1, 3, 1), (2, 3, 1)]
