"""Sets of films liked together, against counting every set."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from cinestream import storage
from cinestream.plans.shelves import association_rules


def test_rules_match_counting_every_set(spark):
    rng = random.Random(3)
    # Made-up members, each with up to six of nine films; some films are liked more.
    likes = {u: {min(rng.randrange(9), rng.randrange(9)) for _ in range(rng.randrange(7))} for u in range(120)}
    rows = [(u, f) for u, films in likes.items() for f in films] * 2
    got = association_rules(spark.createDataFrame(rows, "user_id long, film_id long"), min_share=0.06).collect()
    likes = [films for films in likes.values() if films]

    def n(films) -> int:
        return sum(set(films) <= own for own in likes)

    expected = {}
    for size in range(2, 7):
        for films in combinations(range(9), size):
            if n(films) >= max(5, 0.06 * len(likes)):
                for film in films:
                    rest = tuple(f for f in films if f != film)
                    expected[rest, film] = (n(films), n(films) / n(rest), n(films) / n(rest) / (n([film]) / len(likes)))
    found = {(tuple(r.antecedent), r.consequent): (r.n_members, r.confidence, r.lift) for r in got}
    assert len(found) == len(got) and any(len(a) > 1 for a, _ in found)
    assert found.keys() == expected.keys() and all(found[k] == pytest.approx(expected[k]) for k in found)


def test_no_likes(spark):
    assert association_rules(spark.createDataFrame([], "user_id long, film_id long")).collect() == []


def test_members_who_agree_are_counted_together(spark, monkeypatch):
    stored = []

    def materialize(df, name="stage"):
        stored.append((name, kept := keep(df, name)))
        return kept

    keep = storage.materialize
    monkeypatch.setattr(storage, "materialize", materialize)
    # Made-up members: all like films 1 to 6 but one, and one film of their own.
    likes = spark.range(600).selectExpr("id AS user_id", "explode(array(1, 2, 3, 4, 5, 6, 100 + id)) AS film_id")
    got = association_rules(likes.filter("film_id != 1 + user_id % 6")).collect()
    counts = {tuple(sorted([*r.antecedent, r.consequent])): r.n_members for r in got}
    assert counts == {films: 600 - 100 * len(films) for k in range(2, 6) for films in combinations(range(1, 7), k)}
    rounds = [df.count() for name, df in stored if name == "open_sets"]
    assert rounds[0] == 600 and len(rounds) > 2 and max(rounds[1:]) <= 2**6
