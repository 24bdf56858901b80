"""Outputs survive failed writes, and streams read tables made of many files."""

from __future__ import annotations

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F

from cinestream.functions.json_fields import is_json_object
from cinestream.operators.validation import epoch_timestamp
from cinestream.plans import landing


def test_merge_reruns_on_its_own_output(spark, tmp_path):
    path = str(tmp_path / "history")
    when = dt.datetime(2020, 1, 1)
    history = spark.createDataFrame(
        [(1, 1, 3, when, "web")],
        "user_id long, film_id long, rating int, rated_at timestamp, source string",
    )
    lines = spark.createDataFrame(
        [("f", 1, "1\t1\t5\t1700000000"), ("f", 2, "2\t1\t4\t1700000000000")],
        "file_name string, line_no long, line string",
    )
    landing.run_ratings_upsert(history, lines, path)
    first = sorted((r.user_id, r.rating) for r in spark.read.parquet(path).select("user_id", "rating").collect())
    landing.run_ratings_upsert(spark.read.parquet(path), lines, path)
    again = sorted((r.user_id, r.rating) for r in spark.read.parquet(path).select("user_id", "rating").collect())
    assert first == again == [(1, 5), (2, 4)]


def test_load_logs_its_counts(spark, tmp_path, caplog):
    lines = spark.createDataFrame(
        [("f", 1, "1\t1\t5"), ("f", 2, "x\t1\t5"), ("f", 3, "")], "file_name string, line_no long, line string"
    )
    with caplog.at_level(logging.INFO):
        report = landing.run_ratings_load(lines, str(tmp_path / "a"), str(tmp_path / "b"))
    assert (report.rows_read, report.rows_written, report.rows_rejected) == (2, 1, 1)
    assert "2 lines read, 1 written, 1 rejected" in caplog.text


def test_milliseconds_still_count_as_a_time(spark):
    got = spark.range(1).select(epoch_timestamp(F.lit("1700000000000")).isNotNull()).first()[0]
    assert got


@pytest.mark.parametrize(
    ("body", "valid"),
    [('{"_id":"a"}', True), (' {"_id":"a"} ', True), ('{"_id":"a"} junk', False), ('{"_id":"a"}{"_id":"b"}', False),
     ('{"_id":"a"},{"_id":"b"}', False), ('[1]', False), ('{"_id"', False)],
)
def test_only_one_whole_json_object_is_valid(spark, body, valid):
    row = spark.createDataFrame([(body,)], "body string").select(is_json_object(F.col("body"))).first()
    assert row[0] is valid
