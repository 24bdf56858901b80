"""Scores of recommended films: what is shuffled on the way to them."""

from __future__ import annotations

from cinestream.plans import models


def test_scores_are_summed_where_members_are(spark, monkeypatch):
    # Made-up ratings and neighbours: each member rated ten of forty films, all close to each other.
    train = spark.range(400).selectExpr("id AS user_id", "explode(sequence(1L, 10L)) AS k").selectExpr("user_id", "(user_id + 3 * k) % 40 AS film_id")
    films = spark.range(40).toDF("film_id")
    model = films.crossJoin(films.toDF("neighbour_id")).filter("film_id != neighbour_id").selectExpr("*", "1 / (1 + neighbour_id) AS weight")
    kept = {}
    monkeypatch.setattr(models.storage, "materialize", lambda df, name="": kept.setdefault(name, df))
    assert models.recommend(model, train, films).count() == 4000
    plan = kept["recommendations"]._jdf.queryExecution().optimizedPlan().toString()
    # The only joins above the summed scores would be against ratings, with a row per member and film.
    assert "Join" not in plan[: plan.index("Generate")].split("Aggregate")[0]
