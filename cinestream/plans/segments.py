"""Audience segments: members grouped by the films they choose.

An implicit-feedback model of who rates what gives every member a short vector, and k-means on
those finds the first groups.  Groups are then described by how much more often their members rate
each film than all members do, and members move to the group that explains their own films best.
That description is the kept model: a new member is placed by one join with it.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestream import storage
from cinestream.plans.models import MIN_TRAINING, split_current

SEGMENTS = 10
ROUNDS = 6
#: Ratings that a segment is given in advance, spread like those of all members.
PRIOR = 500


def active_ratings(ratings: DataFrame) -> DataFrame:
    """(user_id, film_id) of the members with at least ``MIN_TRAINING`` ratings."""
    enough = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= MIN_TRAINING)
    return ratings.select("user_id", "film_id").join(enough.select("user_id"), "user_id", "left_semi")


def describe(ratings: DataFrame, placed: DataFrame) -> DataFrame:
    """The model (film_id, segments, weights): per film, how strongly it speaks for each segment.

    A weight is the log of the film's share among the segment's ratings by its share among all.
    The row with a NULL film_id has the log share of members, which decides for members without
    known films.
    """
    members = placed.groupBy("segment").agg(F.count(F.lit(1)).alias("n_members"))
    sizes = ratings.join(placed, "user_id").groupBy("segment").agg(F.count(F.lit(1)).alias("n_segment")).join(members, "segment")
    by_film = ratings.join(placed, "user_id").groupBy("film_id", "segment").agg(F.count(F.lit(1)).alias("n"))
    films = by_film.groupBy("film_id").agg(F.sum("n").alias("n_film"))
    total = sizes.agg(F.sum("n_segment").alias("total"), F.sum("n_members").alias("everyone"))
    # At most SEGMENTS rows beside one row of totals.
    segments = F.broadcast(sizes.crossJoin(total))
    overall = F.col("n_film") / F.col("total")
    share = (F.coalesce("n", F.lit(0)) + PRIOR * overall) / (F.col("n_segment") + PRIOR)
    weights = films.crossJoin(segments).join(by_film, ["film_id", "segment"], "left").select("film_id", "segment", F.log(share / overall).alias("weight"))
    start = segments.select(F.lit(None).cast("long").alias("film_id"), "segment", F.log(F.col("n_members") / F.col("everyone")).alias("weight"))
    pairs = F.array_sort(F.collect_list(F.struct("segment", "weight")))
    return (
        weights.unionByName(start)
        .groupBy("film_id")
        .agg(pairs.alias("pairs"))
        .select("film_id", F.col("pairs.segment").alias("segments"), F.col("pairs.weight").alias("weights"))
    )


def place(ratings: DataFrame, model: DataFrame) -> DataFrame:
    """(user_id, segment) of every member in ``ratings`` by a kept ``model``, without training."""
    start = model.filter("film_id IS NULL").first()
    if start is None:
        return ratings.select("user_id", F.lit(None).cast("int").alias("segment")).limit(0)
    known = model.filter("film_id IS NOT NULL").select("film_id", "weights")
    sums = [F.coalesce(F.sum(F.col("weights")[i]), F.lit(0.0)) + w for i, w in enumerate(start.weights)]
    scores = ratings.select("user_id", "film_id").join(known, "film_id", "left").groupBy("user_id").agg(F.array(*sums).alias("scores"))
    best = F.array_position("scores", F.array_max("scores")).cast("int")
    return scores.select("user_id", F.element_at(F.array(*map(F.lit, start.segments)), best).cast("int").alias("segment"))


def train_segments(ratings: DataFrame, path: str, segments: int = SEGMENTS) -> None:
    """Learn segments from ``ratings`` and keep the model at ``path``, in place of an earlier one.

    Segments that end without a member are dropped, and the others numbered from 1.
    """
    spark = ratings.sparkSession
    ratings = storage.materialize(active_ratings(ratings), "segment_ratings")
    als = ALS(rank=16, maxIter=8, implicitPrefs=True, alpha=10.0, regParam=0.1, seed=3, userCol="user_id", itemCol="film_id", ratingCol="one")
    if ratings.isEmpty():
        storage.replace(spark, path, spark.createDataFrame([], "film_id long, segments array<int>, weights array<double>").write.parquet)
        return
    factors = als.fit(ratings.withColumn("one", F.lit(1.0))).userFactors
    vectors = Normalizer(inputCol="raw", outputCol="features").transform(factors.select("id", array_to_vector("features").alias("raw")))
    clusters = KMeans(k=segments, seed=3, maxIter=30).fit(vectors).transform(vectors)
    placed = storage.materialize(clusters.select(F.col("id").cast("long").alias("user_id"), (F.col("prediction") + 1).alias("segment")), "segments")
    state = storage.RollingState("segments")
    for _ in range(ROUNDS):
        placed = state.store(place(ratings, describe(ratings, placed)))
    present = [r.segment for r in placed.select("segment").distinct().orderBy("segment").collect()]
    names = F.create_map(*[F.lit(v) for i, s in enumerate(present, 1) for v in (s, i)])
    placed = placed.select("user_id", names[F.col("segment")].alias("segment"))
    storage.replace(spark, path, describe(ratings, placed).write.parquet)


def member_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment of every member with enough ratings before the models' cut-off."""
    train, _ = split_current(spark, data_dir)
    path = f"{storage.run_dir(spark, 'member_segments')}/model"
    train_segments(train, path)
    return place(active_ratings(train), spark.read.parquet(path))
