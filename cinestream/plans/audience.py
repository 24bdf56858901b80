"""Members and their ratings together: the dashboard's cube and the retention of signups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestream.functions.parsing import utc_month
from cinestream.plans.members import CLEAN_CTE, clean_members, members
from cinestream.plans.ratings import current_ratings, film_ratings

DIMENSIONS = ["gender", "age", "occupation"]


def member_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, raters, ratings and mean rating for every combination of gender, age and occupation.

    ``all_<dimension>`` is true where a row covers all values of that dimension; a NULL value
    with a false flag stands for the members whose value is unknown.  Ratings are summed per
    member, then per cell, so only the cells are multiplied for the eight levels of the cube.
    """
    rated = current_ratings(spark, data_dir).groupBy("user_id").agg(
        F.count("*").alias("ratings"), F.sum("rating").alias("points")
    )
    cells = (
        clean_members(members(spark, data_dir))
        .join(rated, "user_id", "left")
        .groupBy(*DIMENSIONS)
        .agg(
            F.count("*").alias("members"),
            F.count("ratings").alias("raters"),
            F.sum("ratings").alias("ratings"),
            F.sum("points").alias("points"),
        )
    )
    n_ratings = F.coalesce(F.sum("ratings"), F.lit(0))
    return cells.cube(*DIMENSIONS).agg(
        *((F.grouping(d) == 1).alias(f"all_{d}") for d in DIMENSIONS),
        F.sum("members").alias("n_members"),
        F.sum("raters").alias("n_raters"),
        n_ratings.alias("n_ratings"),
        F.try_divide(F.sum("points"), F.sum("ratings")).cast("double").alias("mean_rating"),
    )


MEMBER_CUBE_SQL = CLEAN_CTE + """
, cur AS (
  SELECT user_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, film_id
                                 ORDER BY rated_at DESC NULLS LAST, rating DESC, source) AS rn
    FROM film_ratings) WHERE rn = 1 AND rating BETWEEN 1 AND 5)
SELECT gender, age, occupation, grouping(gender) = 1 AS all_gender, grouping(age) = 1 AS all_age,
       grouping(occupation) = 1 AS all_occupation, count(DISTINCT mc.user_id) AS n_members,
       count(DISTINCT cur.user_id) AS n_raters, count(rating) AS n_ratings, avg(rating) AS mean_rating
FROM mc LEFT JOIN cur ON mc.user_id = cur.user_id GROUP BY CUBE (gender, age, occupation)
"""


def member_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signup month and months since: how many of its members rated a film in that month.

    Months are UTC calendar months.  Months before the signup month do not count.
    """
    cohorts = members(spark, data_dir).select(
        "user_id", utc_month(F.col("signup_at")).alias("cohort_month")
    )
    active = (
        film_ratings(spark, data_dir)
        .filter(F.col("rated_at").isNotNull())
        .select("user_id", utc_month(F.col("rated_at")).alias("month"))
        .distinct()
    )

    def month_number(day: str):
        return F.year(day) * 12 + F.month(day)

    counts = (
        active.join(cohorts, "user_id")
        .withColumn("months_since", month_number("month") - month_number("cohort_month"))
        .filter("months_since >= 0")
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("n_active"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("n_members"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "n_members",
        "n_active",
        (F.col("n_active") / F.col("n_members")).alias("share"),
    )


MEMBER_RETENTION_SQL = """
WITH c AS (SELECT user_id, CAST(date_trunc('month', signup_at) AS DATE) AS cohort_month FROM members),
s AS (SELECT cohort_month, count(*) AS n_members FROM c GROUP BY cohort_month),
a AS (SELECT cohort_month, date_diff('month', cohort_month, CAST(date_trunc('month', rated_at) AS DATE)) AS months_since,
             count(DISTINCT user_id) AS n_active
      FROM c JOIN film_ratings USING (user_id) WHERE rated_at IS NOT NULL GROUP BY ALL)
SELECT cohort_month, months_since, n_members, n_active, n_active / n_members AS share
FROM a JOIN s USING (cohort_month) WHERE months_since >= 0
"""
