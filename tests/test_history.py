"""What was known before each rating: how often the history is shuffled."""

from __future__ import annotations

from cinestream.plans import history


def test_history_is_shuffled_once_per_member_and_film(spark, monkeypatch):
    # Made-up ratings: a film rated twice by one member, and off the scale in between.
    rows = [(1, 1, 5, 1, "a"), (1, 1, 9, 2, "a"), (1, 1, 3, 3, "a"), (2, 1, 4, 4, "b"), (2, 2, 2, 4, "b"), (2, 1, 4, 4, "b"), (1, 2, 1, 5, "a")]
    rated = spark.createDataFrame(rows, "user_id long, film_id long, rating int, s long, source string")
    rated = rated.selectExpr("user_id", "film_id", "rating", "timestamp_seconds(s) AS rated_at", "source")
    stored, keep = [], history.storage.materialize
    monkeypatch.setattr(history.storage, "materialize", lambda df, name="": stored.append(df) or keep(df, name))
    result = history.history_features(rated)
    got = sorted((r.user_id, r.film_id, r.rating, r.film_n, r.film_mean, r.user_n, r.user_mean) for r in result.collect())
    assert got == [
        (1, 1, 3, 0, None, 0, None),
        (1, 1, 5, 0, None, 0, None),
        (1, 2, 1, 1, 2.0, 1, 3.0),
        (2, 1, 4, 1, 3.0, 0, None),
        (2, 2, 2, 0, None, 0, None),
    ]
    assert stored[0]._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert result._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
