"""Round trips through the file sources and sinks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile


def test_load_from_raw_landed_files(spark):
    from cinestream.plans.landing import read_rating_output, run_ratings_load_from_files

    root = tempfile.mkdtemp()
    src = os.path.join(root, "landing", "2025-11-01")
    os.makedirs(src)
    with open(os.path.join(src, "b1.tsv"), "wb") as fh:
        fh.write("1\t10\t5\t999\n\n5\t€\t3\n 7\t+8\t-1\r\n".encode("iso-8859-15"))
    with open(os.path.join(src, "b2.tsv"), "wb") as fh:
        fh.write(b"2\t20\t3")
    dst, bad = os.path.join(root, "out"), os.path.join(root, "bad")
    report = run_ratings_load_from_files(spark, os.path.join(root, "landing"), dst, bad)
    assert (report.rows_read, report.rows_written, report.rows_rejected) == (4, 3, 1)
    assert sorted(tuple(r) for r in read_rating_output(spark, dst).collect()) == [(1, 10, 5), (2, 20, 3), (7, 8, -1)]
    rejected = spark.read.parquet(bad).collect()
    assert [(r.file_name, r.line_no, r.line, r.reason) for r in rejected] == [
        ("2025-11-01/b1.tsv", 3, "5\t€\t3", "invalid:film_id")
    ]


def test_load_fails_before_touching_output_when_input_is_missing(spark):
    import pytest

    from cinestream.plans.landing import run_ratings_load_from_files

    root = tempfile.mkdtemp()
    dst = os.path.join(root, "out")
    os.makedirs(dst)
    with open(os.path.join(dst, "part-old"), "w") as fh:
        fh.write("old\n")
    with pytest.raises(Exception):
        run_ratings_load_from_files(spark, os.path.join(root, "missing"), dst, os.path.join(root, "bad"))
    assert os.listdir(dst) == ["part-old"]


def test_validate_and_reject_generic_fields(spark):
    from cinestream.operators.validation import reject_rows_with_reason, validate_rows

    df = spark.createDataFrame([("1", "x", "a"), (" 2", "3", "b"), ("", "4", "c")], "p string, q string, r string")
    assert sorted(tuple(r) for r in validate_rows(df, ["p", "q"]).collect()) == [(2, 3, "b")]
    assert sorted((r.r, r.reason) for r in reject_rows_with_reason(df, ["p", "q"]).collect()) == [
        ("a", "invalid:q"),
        ("c", "empty:p"),
    ]
