"""The ratings load: landed tab-separated rating lines validated, written as ``;`` lines,
rejected lines quarantined with a reason, and valid rows merged into the rating history.

Validation rules are in :mod:`cinestream.operators.validation`.  The load is one narrow pass
over the lines (no shuffle); the row counts come from an ``Observation`` on the same pass.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinestream import storage
from cinestream.operators.dedup import latest_by
from cinestream.operators.validation import (
    classify_lines,
    epoch_timestamp,
    raw_fields,
    reject_rows,
    row_counts,
    valid_rows,
)
from cinestream.plans.ratings import latest_of, latest_order
from cinestream.sources.files import delimited_sink, landed_lines, text_scan
from cinestream.sources.tables import read_table

OUTPUT_SCHEMA = "user_id INT, film_id INT, rating INT"


log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    rows_read: int
    rows_written: int
    rows_rejected: int


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def run_ratings_load(lines: DataFrame, dst: str, quarantine: str) -> LoadReport:
    """Validate ``lines`` (``file_name, line_no, line``), write valid rows to ``dst`` as
    ``user_id;film_id;rating`` lines in ISO-8859-15 and rejected lines with their reason to
    ``quarantine`` (parquet).  Both outputs replace earlier ones.

    ``lines`` is resolved before anything is written, so a missing input fails the job without
    touching earlier output.
    """
    obs = Observation("ratings_load")
    observed = classify_lines(lines).observe(
        obs,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reason").isNull()).alias("rows_written"),
    )
    # Lines are parsed once; both outputs are written from the classified copy.
    classified = storage.materialize(observed, "classified_lines")
    delimited_sink(valid_rows(classified).select("user_id", "film_id", "rating"), dst, sep=";")
    rejected = reject_rows(classified).select("file_name", "line_no", "line", "reason")
    storage.replace(lines.sparkSession, quarantine, rejected.write.parquet)
    got = obs.get
    read, written = int(got["rows_read"]), int(got["rows_written"])
    report = LoadReport(read, written, read - written)
    log.info("ratings load: %d lines read, %d written, %d rejected", read, written, read - written)
    return report


def run_ratings_load_from_files(spark: SparkSession, src: str, dst: str, quarantine: str) -> LoadReport:
    """The load over raw landed files: every file under ``src`` (tab-separated, ISO-8859-15) is
    read with its file name and line numbers, then validated and written like
    :func:`run_ratings_load`.  A missing ``src`` fails before any output is touched."""
    return run_ratings_load(landed_lines(spark, src, "ISO-8859-15"), dst, quarantine)


def read_rating_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the load's ``;`` output back as typed rows."""
    return (
        spark.read.schema(OUTPUT_SCHEMA)
        .option("sep", ";")
        .option("header", False)
        .option("lineSep", "\n")
        .csv(path)
    )


def ratings_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load into a new shared folder and return the rows it wrote."""
    lines = rating_lines(spark, data_dir)
    base = storage.run_dir(spark, "ratings_etl")
    run_ratings_load(lines, f"{base}/ratings", f"{base}/quarantine")
    return read_rating_output(spark, f"{base}/ratings")


def rating_output_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact text lines the load writes, read back from its output files."""
    lines = rating_lines(spark, data_dir)
    base = storage.run_dir(spark, "rating_output_lines")
    run_ratings_load(lines, f"{base}/ratings", f"{base}/quarantine")
    return text_scan(spark, f"{base}/ratings")


def rating_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank landed lines with their first three TAB-separated fields as raw text."""
    return raw_fields(rating_lines(spark, data_dir)).select(
        "file_name", "line_no", "user_id", "film_id", "rating"
    )


def rating_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that fail validation, each with the reason for its first failing field."""
    return reject_rows(classify_lines(rating_lines(spark, data_dir))).select(
        "file_name", "line_no", "line", "reason"
    )


def etl_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read (not blank), written (valid) and rejected by the load, as one row."""
    return row_counts(classify_lines(rating_lines(spark, data_dir)))


def landing_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, blank lines, valid lines and rejected lines by kind of fault
    (an empty field or an unparsable field), to spot a bad delivery at a glance."""
    lines = rating_lines(spark, data_dir)
    classified = classify_lines(lines).select("file_name", "reason")
    blanks = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("line").rlike(r"^\s*\z")).alias("n_blank"),
    )
    faults = classified.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("n_valid"),
        F.count_if(F.col("reason").startswith("empty:")).alias("n_empty_field"),
        F.count_if(F.col("reason").startswith("invalid:")).alias("n_invalid_field"),
    )
    return blanks.join(faults, "file_name", "left").select(
        "file_name",
        "n_lines",
        "n_blank",
        F.coalesce("n_valid", F.lit(0)).alias("n_valid"),
        F.coalesce("n_empty_field", F.lit(0)).alias("n_empty_field"),
        F.coalesce("n_invalid_field", F.lit(0)).alias("n_invalid_field"),
    )


def landed_ratings(lines: DataFrame) -> DataFrame:
    """Valid landed lines as history rows: field 4 as epoch seconds (NULL if it does not
    parse as a 64-bit integer) and source ``landing``."""
    return valid_rows(classify_lines(lines)).select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("film_id").cast("bigint").alias("film_id"),
        "rating",
        epoch_timestamp(F.col("epoch")).alias("rated_at"),
        F.lit("landing").alias("source"),
    )


def merge_latest(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row per (user_id, film_id) over both inputs: the latest ``rated_at`` (NULL oldest);
    ties to the incoming row, then the greater rating, then the smaller source.  Merging the
    same incoming rows again gives the same table."""
    cols = ["user_id", "film_id", "rating", "rated_at", "source"]
    both = history.select(*cols, F.lit(1).alias("_prio")).unionByName(
        incoming.select(*cols, F.lit(0).alias("_prio"))
    )
    order = [
        F.col("rated_at").desc_nulls_last(),
        F.col("_prio").asc(),
        F.col("rating").desc(),
        F.col("source").asc(),
    ]
    return latest_by(both, ["user_id", "film_id"], order).drop("_prio")


def run_ratings_upsert(history: DataFrame, lines: DataFrame, dst: str) -> None:
    """Merge the valid landed lines into ``history`` and replace ``dst`` by the whole table.

    ``dst`` may hold ``history`` itself: it changes only once the merged table is complete.
    """
    merged = merge_latest(history, landed_ratings(lines))
    storage.replace(history.sparkSession, dst, merged.write.parquet)


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating history with the landed ratings merged in, written and read back."""
    dst = storage.run_dir(spark, "ratings_upsert") + "/ratings"
    run_ratings_upsert(read_table(spark, data_dir, "film_ratings"), rating_lines(spark, data_dir), dst)
    return spark.read.parquet(dst)


def rating_changes_of(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """What :func:`merge_latest` of ``incoming`` into ``history`` changes, one row per changed pair.

    ``change`` is ``new`` for a member and film without an earlier rating, else ``updated``.
    Of the history only the pairs that ``incoming`` names are ranked.
    """
    pair = ["user_id", "film_id"]
    latest = latest_by(incoming, pair, latest_order())
    before = latest_of(history.join(latest.select(*pair), pair, "left_semi")).select(
        *pair, F.struct("rating", "rated_at", "source").alias("old")
    )
    old = F.col("old")
    # A missing time is older than any other; at equal times the incoming row counts.
    newer = old["rated_at"].isNull() | (F.col("rated_at") >= old["rated_at"])
    same = old.eqNullSafe(F.struct("rating", "rated_at", "source"))
    return (
        latest.join(before, pair, "left")
        .filter(old.isNull() | (newer & ~same))
        .select(
            *pair,
            F.when(old.isNull(), "new").otherwise("updated").alias("change"),
            old["rating"].alias("old_rating"),
            "rating",
            "rated_at",
            "source",
        )
    )


def run_change_feed(history: DataFrame, lines: DataFrame, changes: str) -> None:
    """Append what the valid landed ``lines`` change in ``history`` to the table at ``changes``.

    Run it before the lines are merged; once they are, the same lines change nothing.
    """
    rating_changes_of(history, landed_ratings(lines)).write.mode("append").parquet(changes)


def rating_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change table after one load of all landed lines."""
    changes = storage.run_dir(spark, "rating_change_feed") + "/changes"
    run_change_feed(read_table(spark, data_dir, "film_ratings"), rating_lines(spark, data_dir), changes)
    return spark.read.parquet(changes)


# ---------------------------------------------------------------- reference SQL

_FIELDS_CTE = r"""
WITH f AS (
  SELECT file_name, line_no, line, string_split(line, chr(9)) AS parts FROM rating_lines
  WHERE NOT regexp_full_match(line, '\s*')),
raw AS (
  SELECT file_name, line_no, line,
         nullif(parts[1], '') AS user_id, nullif(parts[2], '') AS film_id,
         nullif(parts[3], '') AS rating, parts[4] AS epoch
  FROM f),
t AS (
  SELECT *, regexp_replace(user_id, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS tu,
            regexp_replace(film_id, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS tf,
            regexp_replace(rating, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS tr,
            regexp_replace(epoch, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS te
  FROM raw),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(tu, '[+-]?[0-9]+') THEN TRY_CAST(tu AS INTEGER) END AS pu,
    CASE WHEN regexp_full_match(tf, '[+-]?[0-9]+') THEN TRY_CAST(tf AS INTEGER) END AS pf,
    CASE WHEN regexp_full_match(tr, '[+-]?[0-9]+') THEN TRY_CAST(tr AS INTEGER) END AS pr,
    CASE WHEN regexp_full_match(te, '[+-]?[0-9]+') THEN TRY_CAST(te AS BIGINT) END AS pe
  FROM t),
c AS (
  SELECT *,
    CASE WHEN user_id IS NULL THEN 'empty:user_id' WHEN pu IS NULL THEN 'invalid:user_id'
         WHEN film_id IS NULL THEN 'empty:film_id' WHEN pf IS NULL THEN 'invalid:film_id'
         WHEN rating IS NULL THEN 'empty:rating' WHEN pr IS NULL THEN 'invalid:rating' END AS reason
  FROM p)
"""

RATING_LINE_FIELDS_SQL = _FIELDS_CTE + "SELECT file_name, line_no, user_id, film_id, rating FROM raw"

RATINGS_ETL_SQL = _FIELDS_CTE + (
    "SELECT pu AS user_id, pf AS film_id, pr AS rating FROM c WHERE reason IS NULL"
)

RATING_OUTPUT_LINES_SQL = _FIELDS_CTE + (
    "SELECT concat_ws(';', pu, pf, pr) AS line FROM c WHERE reason IS NULL"
)

RATING_REJECTS_SQL = _FIELDS_CTE + (
    "SELECT file_name, line_no, line, reason FROM c WHERE reason IS NOT NULL"
)

ETL_ROW_COUNTS_SQL = _FIELDS_CTE + """
SELECT count(*) AS rows_read, count(*) FILTER (WHERE reason IS NULL) AS rows_written,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM c
"""

_MERGED_CTE = _FIELDS_CTE + """
, inc AS (
  SELECT CAST(pu AS BIGINT) AS user_id, CAST(pf AS BIGINT) AS film_id, pr AS rating,
         CASE WHEN pe BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(pe) END AS rated_at,
         'landing' AS source, 0 AS prio
  FROM c WHERE reason IS NULL),
allr AS (
  SELECT user_id, film_id, rating, rated_at, source, 1 AS prio FROM film_ratings
  UNION ALL SELECT * FROM inc),
merged AS (SELECT user_id, film_id, rating, rated_at, source FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, film_id
                               ORDER BY rated_at DESC NULLS LAST, prio, rating DESC, source) AS rn
  FROM allr) WHERE rn = 1)
"""

RATINGS_UPSERT_SQL = _MERGED_CTE + "SELECT * FROM merged"

RATING_CHANGE_FEED_SQL = _MERGED_CTE + """
, lr AS (
  SELECT * FROM film_ratings
  QUALIFY row_number() OVER (PARTITION BY user_id, film_id
                             ORDER BY rated_at DESC NULLS LAST, rating DESC, source) = 1)
SELECT m.user_id, m.film_id, CASE WHEN lr.user_id IS NULL THEN 'new' ELSE 'updated' END AS change,
       lr.rating AS old_rating, m.rating, m.rated_at, m.source
FROM merged m LEFT JOIN lr ON m.user_id = lr.user_id AND m.film_id = lr.film_id
WHERE lr.user_id IS NULL OR m.rating IS DISTINCT FROM lr.rating
   OR m.rated_at IS DISTINCT FROM lr.rated_at OR m.source IS DISTINCT FROM lr.source
"""

LANDING_FILE_QUALITY_SQL = _FIELDS_CTE + r"""
, n AS (SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE regexp_full_match(line, '\s*')) AS n_blank
        FROM rating_lines GROUP BY file_name),
q AS (SELECT file_name, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
             count(*) FILTER (WHERE reason LIKE 'empty:%') AS n_empty_field,
             count(*) FILTER (WHERE reason LIKE 'invalid:%') AS n_invalid_field
      FROM c GROUP BY file_name)
SELECT n.file_name, n_lines, n_blank, coalesce(n_valid, 0) AS n_valid,
       coalesce(n_empty_field, 0) AS n_empty_field, coalesce(n_invalid_field, 0) AS n_invalid_field
FROM n LEFT JOIN q USING (file_name)
"""
