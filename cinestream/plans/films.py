"""The film catalogue and item-item similarity for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestream.operators.relational import preview_rows
from cinestream.operators.similarity import (
    co_rating_stats,
    cosine_pairs,
    nearest_neighbours,
    shared_genre_pairs,
)
from cinestream.plans.ratings import current_ratings
from cinestream.sources.tables import read_table


def films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "films")


def preview_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty films with the smallest ids, titles shortened to twenty characters."""
    return preview_rows(films(spark, data_dir).select("film_id", "title"), ["film_id"], 20, 20)


PREVIEW_FILMS_SQL = """
SELECT film_id, CASE WHEN length(title) > 20 THEN substr(title, 1, 17) || '...' ELSE title END AS title
FROM films ORDER BY film_id LIMIT 20
"""


def film_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content-based pairs: same release year, scored by the number of shared genres."""
    return shared_genre_pairs(films(spark, data_dir))


FILM_PAIR_SCORES_SQL = """
WITH g AS (SELECT DISTINCT film_id, year(release_date) AS yr, unnest(genres) AS genre
           FROM films WHERE release_date IS NOT NULL)
SELECT a.film_id AS item_id, b.film_id AS candidate_id, CAST(count(DISTINCT a.genre) AS INTEGER) AS similarity
FROM g a JOIN g b ON a.yr = b.yr AND a.genre = b.genre AND a.film_id <> b.film_id
WHERE a.genre IS NOT NULL
GROUP BY 1, 2
"""


def _pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return co_rating_stats(current_ratings(spark, data_dir))


def film_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film pairs (item < candidate) with at least ten members who currently rate both."""
    return (
        co_rating_stats(current_ratings(spark, data_dir), value=None)
        .filter(F.col("common_raters") >= 10)
        .select(F.col("a").alias("item_id"), F.col("b").alias("candidate_id"), "common_raters")
    )


def film_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-item cosine similarity over common raters, both orders, at least ten in common."""
    return cosine_pairs(_pair_stats(spark, data_dir), 10)


def film_neighbors_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's ten most similar films by rating cosine similarity."""
    return nearest_neighbours(film_cosine_similarity(spark, data_dir), 10)


_CUR_CTE = """
WITH cur AS (
  SELECT user_id, film_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, film_id
                                 ORDER BY rated_at DESC NULLS LAST, rating DESC, source ASC) AS rn
    FROM film_ratings) WHERE rn = 1 AND rating BETWEEN 1 AND 5),
ps AS (
  SELECT x.film_id AS a, y.film_id AS b, count(*) AS common_raters,
         sum(x.rating * y.rating) / (sqrt(sum(x.rating * x.rating)) * sqrt(sum(y.rating * y.rating))) AS similarity
  FROM cur x JOIN cur y ON x.user_id = y.user_id AND x.film_id < y.film_id
  GROUP BY 1, 2 HAVING count(*) >= 10)
"""

FILM_COOCCURRENCE_SQL = _CUR_CTE + "SELECT a AS item_id, b AS candidate_id, common_raters FROM ps"

FILM_COSINE_SIMILARITY_SQL = _CUR_CTE + """
SELECT a AS item_id, b AS candidate_id, common_raters, similarity FROM ps
UNION ALL SELECT b, a, common_raters, similarity FROM ps
"""

FILM_NEIGHBORS_TOP10_SQL = _CUR_CTE + """
, both_ AS (SELECT a AS item_id, b AS candidate_id, common_raters, similarity FROM ps
            UNION ALL SELECT b, a, common_raters, similarity FROM ps)
SELECT item_id, CAST(rank AS INTEGER) AS rank, candidate_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, common_raters DESC, candidate_id) AS rank
  FROM both_) WHERE rank <= 10
"""
