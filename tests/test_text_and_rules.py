"""Edge cases of tokenizing, line validation, keyword matching, cleaning and display."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinestream.functions.demographics import clean_gender, clean_occupation, clean_zip
from cinestream.functions.text import shorten, space_tokens, split_lines
from cinestream.operators.validation import classify_lines, row_counts


def test_space_tokens(spark):
    cases = {
        "a b": ["a", "b"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a  ": ["a"],
        "": [""],
        "   ": [],
        "a\tb": ["a\tb"],
        "a\t ": ["a\t"],
        "A a,": ["A", "a,"],
        "x \r": ["x", "\r"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: list(r.words) for r in df.select("line", space_tokens(F.col("line")).alias("words")).collect()}
    assert got == cases


def test_split_lines_keeps_empty_pieces_and_cr(spark):
    df = spark.createDataFrame([("a\n\nb\r\n",)], "t string")
    assert df.select(split_lines(F.col("t"))).first()[0] == ["a", "", "b\r", ""]


def test_line_validation_reasons_and_counts(spark):
    lines = [
        ("1\t10\t5\t999", None),
        ("2\t20\t3", None),
        ("", "skip"),
        (" \t ", "skip"),
        ("\t30\t4\t9", "empty:user_id"),
        ("4\tx\t2\t9", "invalid:film_id"),
        ("5\t50", "empty:rating"),
        ("\t60\t\t9", "empty:user_id"),
        ("7\t70\t3.5\t9", "invalid:rating"),
        ("8\t2147483648\t1\t9", "invalid:film_id"),
        ("9\t90\t99\t9", None),
        (" 007\t+4\t-1\r", None),
        ("1\t2\t4,5", "invalid:rating"),
    ]
    df = spark.createDataFrame(
        [("f", i, text) for i, (text, _) in enumerate(lines)], "file_name string, line_no bigint, line string"
    )
    got = {r.line_no: r for r in classify_lines(df).collect()}
    for i, (_, expected) in enumerate(lines):
        if expected == "skip":
            assert i not in got
        else:
            assert got[i].reason == expected, (lines[i], got[i])
    assert (got[11].user_id, got[11].film_id, got[11].rating) == (7, 4, -1)
    counts = row_counts(classify_lines(df)).first()
    assert (counts.rows_read, counts.rows_written, counts.rows_rejected) == (11, 4, 7)


def test_cleaning(spark):
    df = spark.createDataFrame(
        [(" m ", " Student ", " 01234 "), ("Female", "", ""), ("x", None, "t2k4b"), (None, "other", None)],
        "g string, o string, z string",
    )
    got = df.select(clean_gender(F.col("g")), clean_occupation(F.col("o")), clean_zip(F.col("z"))).collect()
    assert [tuple(r) for r in got] == [
        ("M", "student", "01234"),
        ("F", None, None),
        (None, None, "T2K4B"),
        (None, "other", None),
    ]


def test_shorten_counts_code_points(spark):
    df = spark.createDataFrame([("a" * 20,), ("é" * 21,), ("😀" * 25,)], "t string")
    got = [r[0] for r in df.select(shorten(F.col("t"))).collect()]
    assert got == ["a" * 20, "é" * 17 + "...", "😀" * 17 + "..."]
