"""Rating history: current ratings, per-film and per-member statistics, activity over time.

Most jobs start from the *current* ratings: for each member and film the row with the latest
``rated_at`` (NULL older than any time; ties to the greater rating, then the smaller source),
keeping ratings 1 to 5.  Aggregations are pre-aggregated per member or film before any join so
that joins move summaries instead of raw rating rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestream.functions.parsing import utc_day, utc_month
from cinestream.operators.aggregates import with_share
from cinestream.operators.dedup import latest_by, top_k_per_group
from cinestream.operators.relational import with_rank
from cinestream.plans.members import clean_members
from cinestream.sources.tables import read_table


def latest_order() -> list[Column]:
    """Preference among rows of one member and film: latest time (NULL oldest), greater
    rating, smaller source."""
    return [F.col("rated_at").desc_nulls_last(), F.col("rating").desc(), F.col("source").asc()]


def film_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_ratings")


def latest_of(history: DataFrame) -> DataFrame:
    """Each member's most recent row per film (orphans and out-of-range values kept)."""
    return latest_by(history, ["user_id", "film_id"], latest_order())


def in_scale(rating: Column) -> Column:
    return rating.between(1, 5)


def current_of(history: DataFrame) -> DataFrame:
    """Latest rows whose rating is on the 1..5 scale: ``user_id, film_id, rating, rated_at``."""
    return latest_of(history).filter(in_scale(F.col("rating"))).select(
        "user_id", "film_id", "rating", "rated_at"
    )


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_of(film_ratings(spark, data_dir))


_LATEST_CTE = """
WITH lr AS (
  SELECT user_id, film_id, rating, rated_at, source FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, film_id
                                 ORDER BY rated_at DESC NULLS LAST, rating DESC, source ASC) AS rn
    FROM film_ratings) WHERE rn = 1),
cur AS (SELECT user_id, film_id, rating, rated_at FROM lr WHERE rating BETWEEN 1 AND 5)
"""


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_of(film_ratings(spark, data_dir))


LATEST_RATINGS_SQL = _LATEST_CTE + "SELECT * FROM lr"


def ratings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct history row once (a NULL ``rated_at`` equals another NULL)."""
    return film_ratings(spark, data_dir).distinct()


RATINGS_DEDUP_SQL = "SELECT DISTINCT user_id, film_id, rating, rated_at, source FROM film_ratings"


def rating_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = film_ratings(spark, data_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    return with_share(counts)


RATING_VALUE_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM film_ratings GROUP BY rating
"""


def film_stats_of(current: DataFrame) -> DataFrame:
    return current.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
    )


def film_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: current ratings, their mean and sample standard deviation."""
    return film_stats_of(current_ratings(spark, data_dir))


FILM_RATING_STATS_SQL = _LATEST_CTE + """
SELECT film_id, count(*) AS n_ratings, avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating
FROM cur GROUP BY film_id
"""


def _top_films(spark: SparkSession, data_dir: str, order: list[Column], min_ratings: int) -> DataFrame:
    stats = film_rating_stats(spark, data_dir).filter(F.col("n_ratings") >= min_ratings)
    top = with_rank(stats.orderBy(*order).limit(20), order)
    titles = read_table(spark, data_dir, "films").select("film_id", "title")
    return top.join(titles, "film_id", "left").select(
        "rank", "film_id", "title", "n_ratings", "mean_rating"
    )


def top_films_by_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most-rated films (ties to the smaller id) with titles."""
    order = [F.col("n_ratings").desc(), F.col("film_id").asc()]
    return _top_films(spark, data_dir, order, 0)


TOP_FILMS_BY_VOTES_SQL = _LATEST_CTE + """
, s AS (SELECT film_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM cur GROUP BY film_id)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, s.film_id) AS INTEGER) AS rank,
       s.film_id, f.title, n_ratings, mean_rating
FROM s LEFT JOIN films f ON f.film_id = s.film_id
ORDER BY n_ratings DESC, s.film_id LIMIT 20
"""


def top_films_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best-rated films with at least fifty current ratings."""
    order = [F.col("mean_rating").desc(), F.col("n_ratings").desc(), F.col("film_id").asc()]
    return _top_films(spark, data_dir, order, 50)


TOP_FILMS_BY_MEAN_SQL = _LATEST_CTE + """
, s AS (SELECT film_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM cur GROUP BY film_id
        HAVING count(*) >= 50)
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, n_ratings DESC, s.film_id) AS INTEGER) AS rank,
       s.film_id, f.title, n_ratings, mean_rating
FROM s LEFT JOIN films f ON f.film_id = s.film_id
ORDER BY mean_rating DESC, n_ratings DESC, s.film_id LIMIT 20
"""


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: current ratings, distinct raters and mean rating of the genre's films."""
    genres = read_table(spark, data_dir, "films").select(
        "film_id", F.explode(F.array_distinct("genres")).alias("genre")
    )
    joined = current_ratings(spark, data_dir).join(genres, "film_id")
    per_rater = joined.groupBy("genre", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    return per_rater.groupBy("genre").agg(
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_raters"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
    )


GENRE_RATING_STATS_SQL = _LATEST_CTE + """
, g AS (SELECT DISTINCT film_id, unnest(genres) AS genre FROM films)
SELECT genre, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters, avg(rating) AS mean_rating
FROM cur JOIN g USING (film_id) GROUP BY genre
"""


def ratings_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned occupation: current ratings, distinct raters and mean rating."""
    per_user = current_ratings(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    people = clean_members(read_table(spark, data_dir, "members")).select("user_id", "occupation")
    return per_user.join(people, "user_id").groupBy("occupation").agg(
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_raters"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
    )


def film_gender_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: count and mean of current ratings by cleaned gender M, F and unknown."""
    people = clean_members(read_table(spark, data_dir, "members")).select("user_id", "gender")
    joined = current_ratings(spark, data_dir).join(people, "user_id")
    g, r = F.col("gender"), F.col("rating")
    return joined.groupBy("film_id").agg(
        F.count_if(g == "M").alias("n_m"),
        F.count_if(g == "F").alias("n_f"),
        F.count_if(g.isNull()).alias("n_unknown"),
        F.avg(F.when(g == "M", r)).alias("mean_m"),
        F.avg(F.when(g == "F", r)).alias("mean_f"),
    )


def user_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rater: rows loaded, distinct films, mean current rating, first and last rating time."""
    history = film_ratings(spark, data_dir)
    per_film = history.groupBy("user_id", "film_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("rated_at").alias("lo"), F.max("rated_at").alias("hi")
    )
    activity = per_film.groupBy("user_id").agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_films"),
        F.min("lo").alias("first_at"),
        F.max("hi").alias("last_at"),
    )
    means = current_of(history).groupBy("user_id").agg(F.avg("rating").alias("mean_rating"))
    return activity.join(means, "user_id", "left").select(
        "user_id", "n_rows", "n_films", "mean_rating", "first_at", "last_at"
    )


USER_RATING_ACTIVITY_SQL = _LATEST_CTE + """
SELECT a.user_id, a.n_rows, a.n_films, m.mean_rating, a.first_at, a.last_at
FROM (SELECT user_id, count(*) AS n_rows, count(DISTINCT film_id) AS n_films,
             min(rated_at) AS first_at, max(rated_at) AS last_at FROM film_ratings GROUP BY user_id) a
LEFT JOIN (SELECT user_id, avg(rating) AS mean_rating FROM cur GROUP BY user_id) m USING (user_id)
"""


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows naming a member or a film that does not exist, with what is missing."""
    known_users = read_table(spark, data_dir, "members").select("user_id", F.lit(True).alias("_u"))
    known_films = read_table(spark, data_dir, "films").select("film_id", F.lit(True).alias("_f"))
    flagged = (
        film_ratings(spark, data_dir)
        .join(known_users, "user_id", "left")
        .join(known_films, "film_id", "left")
    )
    missing = (
        F.when(F.col("_u").isNull() & F.col("_f").isNull(), "both")
        .when(F.col("_u").isNull(), "user")
        .when(F.col("_f").isNull(), "film")
    )
    return flagged.select(
        "user_id", "film_id", "rating", "rated_at", "source", missing.alias("missing")
    ).filter(F.col("missing").isNotNull())


ORPHAN_RATINGS_SQL = """
SELECT r.user_id, r.film_id, r.rating, r.rated_at, r.source,
       CASE WHEN m.user_id IS NULL AND f.film_id IS NULL THEN 'both'
            WHEN m.user_id IS NULL THEN 'user' ELSE 'film' END AS missing
FROM film_ratings r LEFT JOIN members m ON m.user_id = r.user_id
LEFT JOIN films f ON f.film_id = r.film_id
WHERE m.user_id IS NULL OR f.film_id IS NULL
"""


def monthly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC calendar month of ``rated_at`` (NULL its own month): rows, raters, films.

    Two two-level aggregates (month and member, month and film) instead of distinct counts,
    each pre-aggregated map-side, then joined on the handful of months.
    """
    history = film_ratings(spark, data_dir).select(
        utc_month(F.col("rated_at")).alias("month"), "user_id", "film_id"
    )
    per_user = (
        history.groupBy("month", "user_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("month")
        .agg(F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_users"))
    )
    per_film = (
        history.select("month", "film_id").distinct().groupBy("month").agg(F.count(F.lit(1)).alias("n_films"))
    )
    return per_user.join(per_film, per_user["month"].eqNullSafe(per_film["month"])).select(
        per_user["month"], "n_rows", "n_users", "n_films"
    )


MONTHLY_RATING_COUNTS_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE) AS month, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users, count(DISTINCT film_id) AS n_films
FROM film_ratings GROUP BY 1
"""


def film_rolling_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film and rating day: ratings that day and over the 30 days ending that day.

    Rows are first reduced to one per (film, day), so the per-film window sorts days, not
    ratings, and a heavily rated film costs no more than its number of active days.
    """
    daily = (
        ratings_dedup(spark, data_dir)
        .filter(F.col("rated_at").isNotNull())
        .groupBy("film_id", utc_day(F.col("rated_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_day"))
        .withColumn("_d", F.unix_date("day"))
    )
    w = Window.partitionBy("film_id").orderBy("_d").rangeBetween(-29, 0)
    return daily.select("film_id", "day", "n_day", F.sum("n_day").over(w).alias("n_30d"))


FILM_ROLLING_30D_SQL = """
WITH d AS (SELECT film_id, CAST(timezone('UTC', rated_at) AS DATE) AS day, count(*) AS n_day
           FROM (SELECT DISTINCT * FROM film_ratings) WHERE rated_at IS NOT NULL GROUP BY 1, 2)
SELECT film_id, day, n_day,
       sum(n_day) OVER (PARTITION BY film_id ORDER BY day RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS n_30d
FROM d
"""


def user_top_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's five favourite films: rating, then most recent, then smaller film id."""
    order = [F.col("rating").desc(), F.col("rated_at").desc_nulls_last(), F.col("film_id").asc()]
    top = top_k_per_group(current_ratings(spark, data_dir), ["user_id"], order, 5)
    return top.select("user_id", "rank", "film_id", "rating")


USER_TOP_FILMS_SQL = _LATEST_CTE + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, film_id, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, rated_at DESC NULLS LAST, film_id) AS rank
  FROM cur) WHERE rank <= 5
"""


def user_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rater's mean current rating and its difference from the mean over all current ratings."""
    per_user = current_ratings(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("_s")
    )
    overall = per_user.agg((F.sum("_s") / F.sum("n_ratings")).alias("_g"))
    mean = F.col("_s") / F.col("n_ratings")
    return per_user.crossJoin(F.broadcast(overall)).select(
        "user_id", "n_ratings", mean.alias("mean_rating"), (mean - F.col("_g")).alias("bias")
    )


USER_RATING_BIAS_SQL = _LATEST_CTE + """
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       avg(rating) - (SELECT avg(rating) FROM cur) AS bias
FROM cur GROUP BY user_id
"""


def rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member-film pairs whose first and last dated ratings differ, with the number of rows."""
    dated = ratings_dedup(spark, data_dir).filter(F.col("rated_at").isNotNull())
    agg = dated.groupBy("user_id", "film_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.struct("rated_at", (-F.col("rating")).alias("neg"))).alias("_first"),
        F.max(F.struct("rated_at", "rating")).alias("_last"),
    )
    out = agg.select(
        "user_id",
        "film_id",
        (-F.col("_first.neg")).alias("first_rating"),
        F.col("_last.rating").alias("last_rating"),
        "n_rows",
    )
    return out.filter((F.col("n_rows") >= 2) & (F.col("first_rating") != F.col("last_rating")))


RATING_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM film_ratings WHERE rated_at IS NOT NULL),
a AS (SELECT user_id, film_id, count(*) AS n_rows,
             arg_min(rating, (rated_at, -rating)) AS first_rating,
             arg_max(rating, (rated_at, rating)) AS last_rating
      FROM d GROUP BY user_id, film_id)
SELECT user_id, film_id, first_rating, last_rating, n_rows FROM a
WHERE n_rows >= 2 AND first_rating <> last_rating
"""

RATINGS_BY_OCCUPATION_SQL = _LATEST_CTE + r"""
, mc AS (SELECT user_id, nullif(lower(regexp_replace(occupation, '^\s+|\s+$', '', 'g')), '') AS occupation
         FROM members)
SELECT occupation, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters, avg(rating) AS mean_rating
FROM cur JOIN mc USING (user_id) GROUP BY occupation
"""

FILM_GENDER_SPLIT_SQL = _LATEST_CTE + r"""
, mc AS (SELECT user_id,
         CASE WHEN upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('M', 'MALE') THEN 'M'
              WHEN upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('F', 'FEMALE') THEN 'F' END AS gender
         FROM members)
SELECT film_id, count(*) FILTER (WHERE gender = 'M') AS n_m, count(*) FILTER (WHERE gender = 'F') AS n_f,
       count(*) FILTER (WHERE gender IS NULL) AS n_unknown,
       avg(rating) FILTER (WHERE gender = 'M') AS mean_m, avg(rating) FILTER (WHERE gender = 'F') AS mean_f
FROM cur JOIN mc USING (user_id) GROUP BY film_id
"""
