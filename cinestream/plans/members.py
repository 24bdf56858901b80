"""Member demographics: the dashboard panels, cleaning, quality checks and CSV exchange."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestream import storage
from cinestream.functions.demographics import (
    age_band,
    clean_age,
    clean_gender,
    clean_occupation,
    clean_zip,
)
from cinestream.operators.aggregates import (
    category_share,
    dashboard_summary,
    measure_by,
    top_n,
    with_share,
)
from cinestream.operators.relational import cross_join, distinct_values, preview_rows
from cinestream.sources.files import csv_export, csv_scan_infer
from cinestream.sources.tables import read_table

log = logging.getLogger(__name__)

MEMBER_SCHEMA = (
    "user_id BIGINT, age INT, gender STRING, occupation STRING, zip_code STRING, signup_at TIMESTAMP"
)


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members")


def clean_members(raw: DataFrame) -> DataFrame:
    """One spelling per gender and occupation, impossible ages removed, postal codes trimmed."""
    return raw.select(
        "user_id",
        clean_age(F.col("age")).alias("age"),
        clean_gender(F.col("gender")).alias("gender"),
        clean_occupation(F.col("occupation")).alias("occupation"),
        clean_zip(F.col("zip_code")).alias("zip_code"),
    )


# ---------------------------------------------------------------- panels over stored values


def users_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per gender value exactly as stored (NULL is one value)."""
    return measure_by(members(spark, data_dir), "gender")


USERS_BY_GENDER_SQL = "SELECT gender, count(*) AS n FROM members GROUP BY gender"


def users_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per stored age, ascending with NULL last; no banding."""
    return measure_by(members(spark, data_dir), "age").orderBy(F.col("age").asc_nulls_last())


USERS_BY_AGE_SQL = "SELECT age, count(*) AS n FROM members GROUP BY age ORDER BY age NULLS LAST"


def top_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten occupations with most members, ranked; ties by occupation ascending, NULL last."""
    return top_n(members(spark, data_dir), "occupation", 10)


TOP_OCCUPATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, occupation ASC NULLS LAST) AS INTEGER) AS rank,
       occupation, n
FROM (SELECT occupation, count(*) AS n FROM members GROUP BY occupation)
ORDER BY n DESC, occupation ASC NULLS LAST LIMIT 10
"""


def gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored gender value's share of all members."""
    return category_share(members(spark, data_dir), "gender")


GENDER_SHARE_SQL = """
SELECT gender, count(*) / sum(count(*)) OVER () AS share FROM members GROUP BY gender
"""


def demographic_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members by gender, by age and the ten largest occupations as one table, from one scan."""
    return dashboard_summary(
        members(spark, data_dir), ["gender", "age", "occupation"], ["occupation"], 10
    )


DEMOGRAPHIC_DASHBOARD_SQL = """
SELECT 'gender' AS dimension, gender AS member, count(*) AS n, CAST(NULL AS INTEGER) AS rank
FROM members GROUP BY gender
UNION ALL
SELECT 'age', CAST(age AS VARCHAR), count(*), CAST(NULL AS INTEGER) FROM members GROUP BY age
UNION ALL
SELECT 'occupation', occupation, n, CAST(rank AS INTEGER) FROM (
  SELECT occupation, n, row_number() OVER (ORDER BY n DESC, occupation ASC NULLS LAST) AS rank
  FROM (SELECT occupation, count(*) AS n FROM members GROUP BY occupation))
WHERE rank <= 10
"""


def segment_cross_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stored occupation with every distinct stored gender (NULLs take part)."""
    m = members(spark, data_dir)
    return cross_join(distinct_values(m, "occupation"), distinct_values(m, "gender"))


SEGMENT_CROSS_PRODUCT_SQL = """
SELECT o.occupation, g.gender
FROM (SELECT DISTINCT occupation FROM members) o CROSS JOIN (SELECT DISTINCT gender FROM members) g
"""


# ---------------------------------------------------------------- cleaned demographics


def members_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_members(members(spark, data_dir))


CLEAN_CTE = r"""
WITH mc AS (
  SELECT user_id,
         CASE WHEN age BETWEEN 1 AND 120 THEN age END AS age,
         CASE WHEN upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('M', 'MALE') THEN 'M'
              WHEN upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('F', 'FEMALE') THEN 'F'
         END AS gender,
         nullif(lower(regexp_replace(occupation, '^\s+|\s+$', '', 'g')), '') AS occupation,
         nullif(upper(regexp_replace(zip_code, '^\s+|\s+$', '', 'g')), '') AS zip_code
  FROM members)
"""

MEMBERS_CLEAN_SQL = CLEAN_CTE + "SELECT * FROM mc"


def member_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: rows, NULLs, and non-NULL values the cleaning turns into NULL or changes."""
    raw = members(spark, data_dir)
    cols = ["age", "gender", "occupation", "zip_code"]
    cleaned = {
        "age": clean_age(F.col("age")),
        "gender": clean_gender(F.col("gender")),
        "occupation": clean_occupation(F.col("occupation")),
        "zip_code": clean_zip(F.col("zip_code")),
    }
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        changed = F.col(c).isNotNull() & ~cleaned[c].eqNullSafe(F.col(c))
        aggs.append(F.count_if(changed).alias(f"{c}__changed"))
    stats = raw.agg(*aggs)
    stack = ", ".join(f"'{c}', rows, `{c}__nulls`, `{c}__changed`" for c in cols)
    return stats.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, rows, nulls, changed)")


MEMBER_QUALITY_REPORT_SQL = r"""
WITH m AS (
  SELECT age, gender, occupation, zip_code,
         CASE WHEN age BETWEEN 1 AND 120 THEN age END AS c_age,
         CASE WHEN upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('M', 'MALE') THEN 'M'
              WHEN upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('F', 'FEMALE') THEN 'F'
         END AS c_gender,
         nullif(lower(regexp_replace(occupation, '^\s+|\s+$', '', 'g')), '') AS c_occupation,
         nullif(upper(regexp_replace(zip_code, '^\s+|\s+$', '', 'g')), '') AS c_zip_code
  FROM members)
SELECT 'age' AS column_name, count(*) AS rows, count(*) - count(age) AS nulls,
       count(*) FILTER (WHERE age IS NOT NULL AND c_age IS DISTINCT FROM age) AS changed FROM m
UNION ALL
SELECT 'gender', count(*), count(*) - count(gender),
       count(*) FILTER (WHERE gender IS NOT NULL AND c_gender IS DISTINCT FROM gender) FROM m
UNION ALL
SELECT 'occupation', count(*), count(*) - count(occupation),
       count(*) FILTER (WHERE occupation IS NOT NULL AND c_occupation IS DISTINCT FROM occupation) FROM m
UNION ALL
SELECT 'zip_code', count(*), count(*) - count(zip_code),
       count(*) FILTER (WHERE zip_code IS NOT NULL AND c_zip_code IS DISTINCT FROM zip_code) FROM m
"""


def zip_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members by the first character of the cleaned postal code, with shares."""
    region = F.substring(clean_zip(F.col("zip_code")), 1, 1).alias("region")
    counts = members(spark, data_dir).groupBy(region).agg(F.count(F.lit(1)).alias("n"))
    return with_share(counts)


ZIP_REGION_COUNTS_SQL = CLEAN_CTE + """
SELECT substr(zip_code, 1, 1) AS region, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM mc GROUP BY 1
"""


def occupation_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned occupation: members, members with an age, and mean, youngest and oldest age."""
    return (
        members_clean(spark, data_dir)
        .groupBy("occupation")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count("age").alias("aged"),
            F.avg("age").alias("mean_age"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
        )
    )


OCCUPATION_AGE_PROFILE_SQL = CLEAN_CTE + """
SELECT occupation, count(*) AS members, count(age) AS aged, avg(age) AS mean_age,
       min(age) AS min_age, max(age) AS max_age
FROM mc GROUP BY occupation
"""


def age_band_gender_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members by ten-year age band (rows) and cleaned gender (columns)."""
    g = F.col("gender")
    return (
        members_clean(spark, data_dir)
        .groupBy(age_band(F.col("age")).alias("age_band"))
        .agg(
            F.count_if(g == "M").alias("n_m"),
            F.count_if(g == "F").alias("n_f"),
            F.count_if(g.isNull()).alias("n_unknown"),
            F.count(F.lit(1)).alias("n"),
        )
    )


AGE_BAND_GENDER_MATRIX_SQL = CLEAN_CTE + """
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band,
       count(*) FILTER (WHERE gender = 'M') AS n_m, count(*) FILTER (WHERE gender = 'F') AS n_f,
       count(*) FILTER (WHERE gender IS NULL) AS n_unknown, count(*) AS n
FROM mc GROUP BY 1
"""


def dashboard_clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard over cleaned demographics: every gender and age band, the ten largest
    occupations, and each member's share of all members."""
    mc = members_clean(spark, data_dir).select(
        "gender", age_band(F.col("age")).alias("age_band"), "occupation"
    )
    panels = dashboard_summary(mc, ["gender", "age_band", "occupation"], ["occupation"], 10)
    total = mc.agg(F.count(F.lit(1)).alias("_total"))
    return panels.crossJoin(F.broadcast(total)).select(
        "dimension", "member", "n", (F.col("n") / F.col("_total")).alias("share")
    )


DASHBOARD_CLEAN_SUMMARY_SQL = CLEAN_CTE + """
, t AS (SELECT count(*) AS total FROM mc)
SELECT 'gender' AS dimension, gender AS member, count(*) AS n, count(*) / max(t.total) AS share
FROM mc, t GROUP BY gender
UNION ALL
SELECT 'age_band', CAST(CAST(floor(age / 10) * 10 AS INTEGER) AS VARCHAR), count(*), count(*) / max(t.total)
FROM mc, t GROUP BY 2
UNION ALL
SELECT 'occupation', occupation, n, n / total FROM (
  SELECT occupation, count(*) AS n, max(t.total) AS total,
         row_number() OVER (ORDER BY count(*) DESC, occupation ASC NULLS LAST) AS rk
  FROM mc, t GROUP BY occupation) WHERE rk <= 10
"""


# ---------------------------------------------------------------- CSV exchange


def export_members_csv(spark: SparkSession, data_dir: str) -> str:
    """Write the member table as CSV with a header into a new shared folder; return the folder."""
    out = storage.run_dir(spark, "members_csv") + "/members"
    csv_export(members(spark, data_dir), out)
    return out


def member_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members exported to CSV and read back typed; codes, blanks, empty strings, NULLs and
    microseconds survive."""
    path = export_members_csv(spark, data_dir)
    return csv_scan_infer(
        spark, path, MEMBER_SCHEMA, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )


MEMBER_CSV_ROUND_TRIP_SQL = "SELECT user_id, age, gender, occupation, zip_code, signup_at FROM members"


def distinct_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the member CSV by its header (zip codes as text) and list distinct occupations."""
    users = member_csv_round_trip(spark, data_dir)
    preview = preview_rows(users, ["user_id"], 20)
    for row in preview.collect():
        log.info("members preview: %s", row.asDict())
    return distinct_values(users, "occupation")


DISTINCT_OCCUPATIONS_SQL = "SELECT DISTINCT occupation FROM members"
