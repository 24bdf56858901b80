"""Jobs whose answers are approximate or iterative, checked against exact answers computed
by brute force over the same tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from cinestream.plans import estimates, posts, ratings


def test_distinct_raters_within_stated_error(spark, sf_dir):
    est = estimates.approx_distinct_raters(spark, sf_dir)
    exact = ratings.film_ratings(spark, sf_dir).groupBy("film_id").agg(F.count_distinct("user_id").alias("x"))
    both = est.join(exact, "film_id", "full").collect()
    assert all(r.raters_est is not None and r.x is not None for r in both)
    errors = [abs(r.raters_est - r.x) / r.x for r in both]
    assert max(errors) <= 0.15
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)
    assert all(abs(r.raters_est - r.x) <= 0.05 * r.x for r in both if r.x <= 100)


def test_film_median_rank_error(spark, sf_dir):
    est = {r.film_id: (r.n, r.median_est) for r in estimates.approx_film_median(spark, sf_dir).collect()}
    cur = ratings.current_ratings(spark, sf_dir).groupBy("film_id").agg(F.collect_list("rating").alias("rs")).collect()
    expected = {r.film_id for r in cur if len(r.rs) >= 20}
    assert set(est) == expected
    for r in cur:
        if r.film_id in est:
            n, m = est[r.film_id]
            assert n == len(r.rs) and m in r.rs
            assert sum(x <= m for x in r.rs) >= 0.45 * n and sum(x >= m for x in r.rs) >= 0.45 * n


def test_top_words_bounds(spark, sf_dir):
    est = {r.word: r.n_est for r in estimates.approx_top_words(spark, sf_dir).collect()}
    counts = {r.word: r.n for r in posts.tokenize_words(spark, sf_dir).groupBy("word").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    assert {w for w, c in counts.items() if c >= 0.005 * total} <= set(est)
    assert all(counts[w] >= 0.004 * total for w in est)
    assert all(abs(est[w] - counts[w]) <= 0.001 * total for w in est)
