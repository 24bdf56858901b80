"""A member's residuals on similar films, against adding them up one by one."""

from __future__ import annotations

import random

import pytest

from cinestream.plans import models


@pytest.mark.parametrize("members", [20, 1000])
def test_weighted_residuals_match_brute_force(spark, monkeypatch, members):
    rng = random.Random(5)
    monkeypatch.setattr(models, "MEMBERS_PER_PART", members)
    # Made-up residuals, targets and cosines; film 99 has no neighbours and member 70 no residuals.
    rated = {u: {f: rng.uniform(-2, 2) for f in rng.sample(range(-3, 60), rng.randrange(1, 30))} for u in range(70)}
    asked = {(u, rng.choice([99, *range(-3, 60)])) for u in range(71) for _ in range(4)}
    cosine = {(a, b): rng.random() for a in range(-3, 60) for b in range(-3, 60) if a != b and rng.random() < 0.5}
    expected = {}
    for u, b in asked:
        near = [(cosine[a, b], r) for a, r in rated.get(u, {}).items() if (a, b) in cosine]
        if near:
            expected[u, b] = sum(w * r for w, r in near) / (sum(w for w, _ in near) + 1)
    result = models.neighbour_residual(
        spark.createDataFrame(sorted(asked), "user_id long, film_id long"),
        spark.createDataFrame([(u, f, r) for u, own in rated.items() for f, r in own.items()], "user_id long, film_id long, r double"),
        spark.createDataFrame([(a, b, w) for (a, b), w in cosine.items()], "a long, b long, w double"),
    )
    got = {(r.user_id, r.film_id): r.knn for r in result.collect()}
    assert got.keys() == expected.keys() and all(got[k] == pytest.approx(expected[k]) for k in got)
    # Sums above a join would mean a shuffled row for every target and rated film.
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan.split("Join")[0]
