"""Held-out checks of the learned models on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from cinestream.plans import models, segments
from cinestream.sources.tables import read_table


def test_recommendations_beat_popularity(spark, sf_dir):
    train, test = models.split_current(spark, sf_dir)
    catalogue = read_table(spark, sf_dir, "films").select("film_id")
    recs = models.film_recommendations(spark, sf_dir).cache()
    active = train.groupBy("user_id").count().filter("count >= 5").select("user_id")
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.count_distinct("film_id").alias("d"))
    assert per_user.filter("n != 10 OR d != 10").count() == 0
    assert per_user.count() == active.count()
    seen = train.select("user_id", "film_id")
    assert recs.join(seen, ["user_id", "film_id"]).count() == 0
    assert recs.join(catalogue, "film_id", "left_anti").count() == 0
    w_score = Window.partitionBy("user_id").orderBy("rank")
    assert recs.withColumn("prev", F.lag("score").over(w_score)).filter("prev < score").count() == 0

    good = (
        test.filter("rating >= 4")
        .join(catalogue, "film_id", "left_semi")
        .join(active, "user_id", "left_semi")
        .select("user_id", "film_id")
    )
    evaluated = good.select("user_id").distinct().count()
    popularity = train.join(catalogue, "film_id", "left_semi").groupBy("film_id").agg(F.count("*").alias("pop"))
    w = Window.partitionBy("user_id").orderBy(F.desc("pop"), "film_id")
    baseline = (
        active.crossJoin(popularity)
        .join(seen, ["user_id", "film_id"], "left_anti")
        .withColumn("rk", F.row_number().over(w))
        .filter("rk <= 10")
    )

    def hit_rate(df):
        return df.join(good, ["user_id", "film_id"]).select("user_id").distinct().count() / evaluated

    assert hit_rate(recs) >= 1.05 * hit_rate(baseline)


def test_refresh_completes_lists_from_a_kept_model(spark, tmp_path):
    # Made-up ratings: members 1 and 2 share films, member 3 rated films that nobody else did.
    rated = [(1, f) for f in range(1, 7)] + [(2, f) for f in range(2, 9)] + [(3, f) for f in range(20, 26)]
    train = spark.createDataFrame(rated, "user_id long, film_id long")
    catalogue = spark.createDataFrame([(f,) for f in range(1, 41)], "film_id long")
    path = str(tmp_path / "model")
    models.train_recommender(train, path)
    lists = {}
    for r in models.refresh_recommendations(path, train, catalogue).orderBy("user_id", "rank").collect():
        lists.setdefault(r.user_id, []).append(r)
    assert sorted(lists) == [1, 2, 3]
    for user, rows in lists.items():
        films = [r.film_id for r in rows]
        assert [r.rank for r in rows] == list(range(1, 11)) and len(set(films)) == 10
        assert not set(films) & {f for u, f in rated if u == user}
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
    assert {r.film_id for r in lists[1][:2]} == {7, 8}
    assert [r.film_id for r in lists[3]] == [2, 3, 4, 5, 6, 1, 7, 8, 9, 10]


def test_prediction_beats_plain_biases(spark, sf_dir):
    train, _ = models.split_current(spark, sf_dir)
    pred = models.rating_prediction(spark, sf_dir).cache()
    assert pred.filter(F.col("predicted").isNull() | F.isnan("predicted")).count() == 0
    mu = train.agg(F.avg("rating")).first()[0]
    bu = train.groupBy("user_id").agg(F.avg(F.col("rating") - mu).alias("bu"))
    bi = train.groupBy("film_id").agg(F.avg(F.col("rating") - mu).alias("bi"))
    scored = pred.join(bu, "user_id").join(bi, "film_id").withColumn("b", F.lit(mu) + F.col("bu") + F.col("bi"))
    assert scored.count() == pred.count()
    ours, base = scored.select(
        F.sqrt(F.avg((F.col("predicted") - F.col("rating")) ** 2)),
        F.sqrt(F.avg((F.col("b") - F.col("rating")) ** 2)),
    ).first()
    assert ours < base


def test_segments_predict_film_choices(spark, sf_dir, tmp_path):
    train, test = (part.cache() for part in models.split_current(spark, sf_dir))
    placed = segments.member_segments(spark, sf_dir).cache()
    active = segments.active_ratings(train).select("user_id").distinct()
    assert placed.count() == active.count() == placed.join(active, "user_id").count()
    numbers = sorted(r.segment for r in placed.select("segment").distinct().collect())
    assert 2 <= len(numbers) <= 10 and numbers == list(range(1, len(numbers) + 1))

    def hit_rate(segment_of):
        rated = train.join(segment_of, "user_id").groupBy("segment", "film_id").count()
        place = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("count"), "film_id"))
        shelf = rated.withColumn("place", place).filter("place <= 100")
        asked = test.join(segment_of, "user_id")
        return asked.join(shelf, ["segment", "film_id"], "left_semi").count() / asked.count()

    assert hit_rate(placed) >= 1.2 * hit_rate(placed.withColumn("segment", F.lit(1)))


def test_new_members_are_placed_by_a_kept_model(spark, tmp_path):
    # Made-up ratings: two groups of members with films of their own.
    rated = [(u, 100 * (u % 2) + f) for u in range(40) for f in range(u % 5, u % 5 + 12)]
    path = str(tmp_path / "model")
    segments.train_segments(spark.createDataFrame(rated, "user_id long, film_id long"), path, 2)
    new = spark.createDataFrame([(50, 3), (50, 4), (51, 103), (51, 105), (52, 999)], "user_id long, film_id long")
    got = {r.user_id: r.segment for r in segments.place(new, spark.read.parquet(path)).collect()}
    assert {got[50], got[51]} == {1, 2} and got[52] in (1, 2)
    segments.train_segments(new.filter("false"), path)
    assert segments.place(new, spark.read.parquet(path)).collect() == []
