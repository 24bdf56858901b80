"""Loads that arrive one after another give what one load of everything would give."""

from __future__ import annotations

import json

from cinestream.plans import landing
from cinestream.sources.tables import read_table


def test_merged_files_change_nothing(spark, small_dir, tmp_path):
    history, lines = (read_table(spark, small_dir, t) for t in ("film_ratings", "rating_lines"))
    changes, merged = str(tmp_path / "changes"), str(tmp_path / "merged")
    landing.run_change_feed(history, lines, changes)
    n = spark.read.parquet(changes).count()
    landing.run_ratings_upsert(history, lines, merged)
    landing.run_change_feed(spark.read.parquet(merged), lines, changes)
    assert spark.read.parquet(changes).count() == n > 0
