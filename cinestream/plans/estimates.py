"""Approximate answers with stated error bounds, computed in one pass with small sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestream.functions.keywords import hashtags, post_tokens
from cinestream.functions.parsing import truncate_ts
from cinestream.plans.posts import posts, tokenize_words
from cinestream.plans.ratings import current_ratings, film_ratings

# Relative standard deviation asked of HyperLogLog++ for hourly distinct counts.
DISTINCT_RSD = 0.01


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per film (every film that has a rating row).

    A HyperLogLog sketch of 4,096 registers per film, merged from partial sketches: about 1.6%
    standard error, and exact for films with few raters.
    """
    return (
        film_ratings(spark, data_dir)
        .groupBy("film_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 12)).alias("raters_est"))
    )


def approx_film_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median current rating of films with at least twenty current ratings."""
    return (
        current_ratings(spark, data_dir)
        .groupBy("film_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("rating", 0.5, 10_000).cast("int").alias("median_est"),
        )
        .filter(F.col("n") >= 20)
    )


def approx_hourly_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hashtags and distinct authors per UTC hour of creation."""
    feed = posts(spark, data_dir).select(
        truncate_ts(F.col("created_at"), 3600).alias("hour"),
        "author_id",
        F.explode_outer(hashtags(post_tokens(F.col("text")))).alias("hashtag"),
    )
    return feed.groupBy("hour").agg(
        F.approx_count_distinct("hashtag", DISTINCT_RSD).alias("hashtags_est"),
        F.approx_count_distinct("author_id", DISTINCT_RSD).alias("authors_est"),
    )


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words making up at least about half a percent of all words, with estimated counts.

    A frequent-items sketch of 10,000 counters is off by a small part of 0.05% of all words, so
    reporting estimates of at least 0.45% returns every word at 0.5% or more and none under
    0.4%.  At most 222 words can reach 0.45%, so asking for 300 leaves none out.
    """
    found = tokenize_words(spark, data_dir).agg(
        F.expr("approx_top_k(word, 300, 10000)").alias("top"), F.count("word").alias("n")
    )
    return (
        found.select("n", F.inline("top"))
        .filter(F.col("count") >= 0.0045 * F.col("n"))
        .select(F.col("item").alias("word"), F.col("count").alias("n_est"))
    )
