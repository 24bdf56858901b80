"""What was known at the time: ratings beside the state of their film and member just before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestream import storage
from cinestream.functions.parsing import utc_day
from cinestream.plans.ratings import film_ratings, in_scale


def rating_steps(history: DataFrame) -> DataFrame:
    """Each distinct dated row with (n, total): how it changes the current ratings.

    A member's first rating of a film adds one, a later one replaces it, and one off the scale
    takes it away.  Rows of one moment are in order of preference, the current one last, so
    their changes add up to that of the moment.  Rows without a time never count.
    """
    rows = history.select("user_id", "film_id", "rating", "rated_at", "source").filter(F.col("rated_at").isNotNull())
    # Everything about a member happens where that member's rows are, after this one shuffle.
    rows = rows.repartition("user_id").distinct()
    rating = F.when(in_scale(F.col("rating")), F.col("rating"))
    order = [F.col("rated_at").asc(), F.col("rating").asc(), F.col("source").desc()]
    earlier = F.lag(rating).over(Window.partitionBy("user_id", "film_id").orderBy(*order))
    return rows.select(
        "*",
        (rating.isNotNull().cast("int") - earlier.isNotNull().cast("int")).alias("n"),
        (F.coalesce(rating, F.lit(0)) - F.coalesce(earlier, F.lit(0))).cast("int").alias("total"),
    )


def sums_before(*group: str) -> list[Column]:
    """The sums of ``n`` and ``total`` over the rows of the group with an earlier moment."""
    earlier = Window.partitionBy(*group).orderBy(F.unix_micros("rated_at")).rangeBetween(Window.unboundedPreceding, -1)
    return [F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("n", "total")]


def history_features(history: DataFrame) -> DataFrame:
    """Each distinct dated rating on the scale with its film's and its member's state just before.

    Ratings of the same moment do not see each other, and later ratings never change a row.  A
    film's sums run over days first and then within each day, so the history of a very popular
    film is spread over as many tasks as it has days.
    """
    user_n, user_total = sums_before("user_id")
    steps = rating_steps(history).select("*", user_n.alias("user_n"), user_total.alias("user_total"))
    steps = storage.materialize(steps.filter(F.col("user_id").isNotNull() & F.col("film_id").isNotNull()), "rating_steps")
    steps = steps.withColumn("day", utc_day(F.col("rated_at")))
    days = steps.groupBy("film_id", "day").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    by_day = Window.partitionBy("film_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select("film_id", "day", *[F.coalesce(F.sum(c).over(by_day), F.lit(0)).alias(f"{c}_0") for c in ("n", "total")])
    film_n, film_total = sums_before("film_id", "day")
    running = steps.select("*", film_n.alias("film_n"), film_total.alias("film_total")).filter(in_scale(F.col("rating")))
    film_n, film_total = F.col("film_n") + F.col("n_0"), F.col("film_total") + F.col("total_0")
    return running.join(opening, ["film_id", "day"]).select(
        "user_id",
        "film_id",
        "rating",
        "rated_at",
        "source",
        film_n.alias("film_n"),
        F.when(film_n > 0, film_total / film_n).alias("film_mean"),
        "user_n",
        F.when(F.col("user_n") > 0, F.col("user_total") / F.col("user_n")).alias("user_mean"),
    )


def rating_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_features(film_ratings(spark, data_dir))


# Every earlier current rating is found anew for each row, which suits small tables only.
RATING_HISTORY_FEATURES_SQL = """
WITH m AS (
  SELECT * FROM film_ratings WHERE rated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, film_id, rated_at ORDER BY rating DESC, source) = 1),
v AS (
  SELECT user_id, film_id, rating, rated_at AS since,
         coalesce(lead(rated_at) OVER (PARTITION BY user_id, film_id ORDER BY rated_at), TIMESTAMP '9999-01-01') AS until
  FROM m),
r AS (
  SELECT DISTINCT user_id, film_id, rating, rated_at, source FROM film_ratings
  WHERE rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL),
f AS (
  SELECT r.film_id, r.rated_at, count(v.rating) AS film_n, avg(v.rating) AS film_mean
  FROM (SELECT DISTINCT film_id, rated_at FROM r) r LEFT JOIN v
    ON v.film_id = r.film_id AND v.since < r.rated_at AND v.until >= r.rated_at AND v.rating BETWEEN 1 AND 5
  GROUP BY 1, 2),
u AS (
  SELECT r.user_id, r.rated_at, count(v.rating) AS user_n, avg(v.rating) AS user_mean
  FROM (SELECT DISTINCT user_id, rated_at FROM r) r LEFT JOIN v
    ON v.user_id = r.user_id AND v.since < r.rated_at AND v.until >= r.rated_at AND v.rating BETWEEN 1 AND 5
  GROUP BY 1, 2)
SELECT user_id, film_id, rating, rated_at, source, film_n, film_mean, user_n, user_mean
FROM r JOIN f USING (film_id, rated_at) JOIN u USING (user_id, rated_at)
"""
