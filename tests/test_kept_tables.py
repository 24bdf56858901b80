"""Tables kept up to date or cleaned in place: reruns, late rows and look-ups."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from cinestream.plans.privacy import MemberData, write_release
from cinestream.plans.refresh import RatedFilms


def test_statistics_follow_every_load(spark):
    # Made-up ratings: film 1 is re-rated off the scale, film 2 is new, film 3 stays.
    at = dt.datetime(2020, 1, 1)
    history = [(1, 1, 4, at, "web"), (1, 3, 5, at, "web"), (2, 3, 2, at, "app"), (3, 9, 9, at, "app")]
    films = RatedFilms(spark.createDataFrame(history, "user_id long, film_id long, rating int, rated_at timestamp, source string"))
    lines = [("a", 1, "1\t1\t6\t1700000000"), ("a", 2, "7\t2\t3\t1700000000"), ("a", 3, "3\t9\t1\t1700000000")]
    lines = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    for _ in range(2):
        films.load(lines)
        got = {r.film_id: (r.n_ratings, r.mean_rating, r.stddev_rating) for r in films.films().collect()}
        assert got == {2: (1, 3.0, None), 3: (2, 3.5, pytest.approx(4.5**0.5)), 9: (1, 1.0, None)}


def test_erasure_leaves_all_else_and_nothing_erased(spark):
    members = spark.createDataFrame(
        [(1, 13, "m", "none", "1"), (2, 14, "f", None, None), (3, None, None, None, None), (4, 9, "f", "none", "2")],
        "user_id long, age int, gender string, occupation string, zip_code string",
    )
    ratings = spark.createDataFrame([(1, 5), (1, 5), (2, 5), (None, 6)], "user_id long, film_id long")
    text = ["1\t2\t3", "", "2\t1\t1\r", " +1 \tx", "  ", "1x\t3", "2\té", ""]
    files = {"landing/a +1%.tsv": text, "landing/b=2.tsv": ["3\t1\t4"] * 3}
    rows = [(name, i, line) for name, own in files.items() for i, line in enumerate(own, start=1)]
    data = MemberData(members, ratings, spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    assert {tuple(r) for r in data.erase().collect()} == {(1, 2, 2), (4, 0, 0)}
    for _ in range(2):
        kept = {}
        for r in sorted(data.lines().collect(), key=lambda r: r.line_no):
            kept.setdefault(r.file_name, []).append(r.line)
        assert kept == files | {"landing/a +1%.tsv": [text[i] for i in (1, 2, 4, 5, 6, 7)]}
        assert {r.user_id for r in data.members.collect()} == {2, 3}
        assert sorted(map(str, (r.user_id for r in data.ratings.collect()))) == ["2", "None"]
        assert data.erase().count() == 0
    for state in (data._members, data._ratings, data._files):
        folder = os.path.dirname(state.path.removeprefix("file:"))
        assert os.path.basename(state.path) in os.listdir(folder)
        assert not any(b" +1 \tx" in open(f, "rb").read() for f in glob.glob(f"{folder}/*/*/*.txt"))


def test_release_counts_everyone_once(spark, tmp_path):
    # Made-up members; those of unknown age are a group like any other.
    people = [(30, "M", "none", "1")] * 5 + [(30, "M", "none", c) for c in "2345"] + [(30, "M", None, "2")]
    people += [(None, "F", f"job{i}", None) for i in range(5)] + [(70, None, None, None)] * 4
    people += [(50, "F", "artist", c) for c in "12345"]
    df = spark.createDataFrame(people, "age int, gender string, occupation string, zip_code string")
    assert write_release(df, str(tmp_path / "out")) == 4
    got = {tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got == {(1, 30, "M", "none", "1", 5), (2, 50, "F", "artist", None, 5), (3, 30, "M", None, None, 5), (3, None, "F", None, None, 5)}
