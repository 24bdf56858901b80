"""Film statistics kept up to date from changed ratings instead of the whole rating history.

The stored statistics hold whole-number sums per film, so adding and taking away ratings is exact
however often it is done.  They lie beside the ratings they describe, and both are replaced in one
step: a load that stops halfway leaves the earlier pair, and one that is repeated changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestream import storage
from cinestream.plans.landing import RATINGS_UPSERT_SQL, landed_ratings, merge_latest, rating_changes_of, rating_lines
from cinestream.plans.ratings import current_of, film_ratings, in_scale, latest_of

SUMS = ("n_ratings", "total", "squares")


def sums_of(ratings: DataFrame) -> DataFrame:
    """Per film the number of ratings, their sum and the sum of their squares."""
    rating = F.col("rating").cast("bigint")
    return ratings.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum(rating).alias("total"), F.sum(rating * rating).alias("squares")
    )


def refreshed(sums: DataFrame, changes: DataFrame) -> DataFrame:
    """``sums`` after ``changes``, rows with a ``rating`` in the place of an ``old_rating``.

    Only ratings on the scale count, so a change may add a rating, take one away or both.  Films
    left without one lose their row.
    """
    added = changes.filter(in_scale(F.col("rating"))).select("film_id", "rating")
    gone = changes.filter(in_scale(F.col("old_rating"))).select("film_id", F.col("old_rating").alias("rating"))
    taken = sums_of(gone).select("film_id", *[(-F.col(c)).alias(c) for c in SUMS])
    every = sums.select("film_id", *SUMS).unionByName(sums_of(added)).unionByName(taken)
    return every.groupBy("film_id").agg(*[F.sum(c).alias(c) for c in SUMS]).filter("n_ratings > 0")


def statistics(sums: DataFrame) -> DataFrame:
    """Number, mean and sample standard deviation of each film's ratings, from their sums."""
    n, total, squares = (F.col(c).cast("decimal(18,0)") for c in SUMS)
    spread = (n * squares - total * total).cast("double") / (F.col("n_ratings") * (F.col("n_ratings") - 1.0))
    return sums.select(
        "film_id",
        "n_ratings",
        (F.col("total") / F.col("n_ratings")).alias("mean_rating"),
        F.when(F.col("n_ratings") > 1, F.sqrt(spread)).alias("stddev_rating"),
    )


class RatedFilms:
    """Current ratings and the film statistics over them, stored as one version in a new folder."""

    def __init__(self, history: DataFrame):
        self.spark = history.sparkSession
        self.path = storage.run_dir(self.spark, "rated_films") + "/current"
        latest_of(history).write.parquet(f"{self.path}/ratings")
        sums_of(current_of(self.ratings())).write.parquet(f"{self.path}/films")

    def ratings(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/ratings")

    def films(self) -> DataFrame:
        return statistics(self.spark.read.parquet(f"{self.path}/films"))

    def load(self, lines: DataFrame) -> None:
        """Merge the valid landed ``lines`` and bring the statistics up to date from what they change."""
        ratings, sums = self.ratings(), self.spark.read.parquet(f"{self.path}/films")
        incoming = storage.materialize(landed_ratings(lines), "landed_ratings")
        films = refreshed(sums, rating_changes_of(ratings, incoming))

        def write(new: str) -> None:
            films.write.parquet(f"{new}/films")
            merge_latest(ratings, incoming).write.parquet(f"{new}/ratings")

        storage.replace(self.spark, self.path, write)


def film_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored film statistics after the landed rating files have been merged."""
    films = RatedFilms(film_ratings(spark, data_dir))
    films.load(rating_lines(spark, data_dir))
    return films.films()


FILM_STATS_REFRESH_SQL = f"""
SELECT film_id, count(*) AS n_ratings, avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating
FROM ({RATINGS_UPSERT_SQL}) WHERE rating BETWEEN 1 AND 5 GROUP BY film_id
"""
