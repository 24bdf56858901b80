"""Shapes of physical plans that matter at scale."""

from __future__ import annotations

from cinestream.operators.validation import classify_lines, valid_rows
from cinestream.plans import landing, members, posts, ratings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ratings_load_needs_no_shuffle(spark, small_dir):
    plan = _plan(valid_rows(classify_lines(landing.rating_lines(spark, small_dir))))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_dashboard_scans_members_once(spark, small_dir):
    plan = _plan(members.demographic_dashboard(spark, small_dir))
    assert plan.count("members.parquet") == 1 or plan.count("FileScan parquet") == 1
    assert "Expand" in plan


def test_latest_rows_limit_before_shuffle(spark, small_dir):
    df = ratings.latest_ratings(spark, small_dir)
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple")
    )
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(members.users_by_gender(spark, small_dir))
    assert "ReadSchema: struct<gender:string>" in plan


def test_no_python_in_batch_jobs(spark, small_dir):
    for job in (posts.hashtag_counts, posts.word_count, ratings.genre_rating_stats, members.member_quality_report):
        plan = _plan(job(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan
