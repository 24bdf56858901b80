"""Members' data protected: the youngest erased, and demographics fit for publication."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestream import storage
from cinestream.functions.demographics import age_band
from cinestream.functions.parsing import parse_int32
from cinestream.plans.landing import rating_lines
from cinestream.plans.members import CLEAN_CTE, clean_members, members, members_clean
from cinestream.plans.ratings import film_ratings
from cinestream.sources.files import landed_lines

log = logging.getLogger(__name__)

#: Members below this age may not be stored.
LEAST_AGE = 14
#: Members are published in groups of at least this size.
LEAST_GROUP = 5
DETAIL = ["age_band", "gender", "occupation", "region"]


class MemberData:
    """Copies of the members, their ratings and the landed rating files, in new folders.

    An erasure writes a new version of each copy and removes the one before, so nothing erased
    is left in storage.  Members are replaced last: if an erasure stops halfway, the next one
    still knows whom to erase.
    """

    def __init__(self, members: DataFrame, ratings: DataFrame, lines: DataFrame):
        self.spark = members.sparkSession
        self._members, self._ratings = storage.RollingState("members"), storage.RollingState("member_ratings")
        self._files = storage.RollingState("landed_files")
        self.members = self._members.store(members)
        self.ratings = self._ratings.store(ratings)
        self._store_files(lines)

    def lines(self) -> DataFrame:
        """``(file_name, line_no, line)`` of the landed files as they are now."""
        stored = landed_lines(self.spark, self._files.path, "UTF-8")
        # The folder's name is the file's, with characters such as the slash as %2F.
        name = F.regexp_extract("file_name", "file_name=([^/]+)/", 1)
        return stored.withColumn("file_name", F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))))

    def _store_files(self, lines: DataFrame) -> None:
        """Write the text file of each ``file_name``; one without lines is left out."""
        ordered = lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
        files = ordered.select("file_name", F.col("line").alias("value")).write.partitionBy("file_name")
        self._files.write(self.spark, files.option("lineSep", "\n").text)

    def erase(self, least_age: int = LEAST_AGE) -> DataFrame:
        """Erase members younger than ``least_age`` and all that they rated.

        Returns ``(user_id, n_ratings, n_lines)`` for each of them: the rows and landed lines
        removed.  Members of unknown age stay.
        """
        young = clean_members(self.members).filter(F.col("age") < least_age).select("user_id").distinct()
        young = storage.materialize(young, "erased_members")
        lines = self.lines().withColumn("user_id", parse_int32(F.get(F.split("line", "\t", -1), 0)).cast("bigint"))
        rated = self.ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
        landed = lines.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_lines"))
        report = young.join(rated, "user_id", "left").join(landed, "user_id", "left").fillna(0)
        report = storage.materialize(report, "erasure_report")
        self.ratings = self._ratings.store(self.ratings.join(young, "user_id", "left_anti").select(self.ratings.columns))
        self._store_files(lines.join(young, "user_id", "left_anti"))
        self.members = self._members.store(self.members.join(young, "user_id", "left_anti").select(self.members.columns))
        return report


def member_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was stored about members under 14 and has been erased from copies of the tables."""
    data = MemberData(members(spark, data_dir), film_ratings(spark, data_dir), rating_lines(spark, data_dir))
    return data.erase()


MEMBER_ERASURE_SQL = CLEAN_CTE + r"""
, l AS (SELECT regexp_replace(string_split(line, chr(9))[1], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS field FROM rating_lines),
n AS (SELECT TRY_CAST(field AS INTEGER) AS user_id, count(*) AS n FROM l WHERE regexp_full_match(field, '[+-]?[0-9]+') GROUP BY 1)
SELECT user_id, (SELECT count(*) FROM film_ratings r WHERE r.user_id = y.user_id) AS n_ratings,
       coalesce((SELECT n FROM n WHERE n.user_id = y.user_id), 0) AS n_lines
FROM (SELECT DISTINCT user_id FROM mc WHERE age < 14) y
"""


def write_release(cleaned: DataFrame, path: str, least: int = LEAST_GROUP) -> int:
    """Write groups of at least ``least`` members who share what is published about them.

    Members are grouped by all of ``DETAIL`` first.  Those in smaller groups are grouped again
    with less detail, twice at most.  Returns how many are left and thus withheld.
    """
    described = cleaned.select(
        age_band(F.col("age")).alias("age_band"), "gender", "occupation", F.substring("zip_code", 1, 1).alias("region")
    )
    counts = described.groupBy(*DETAIL).agg(F.count(F.lit(1)).alias("n_members"))
    counts = storage.materialize(counts, "member_groups")
    levels = []
    for level, used in enumerate((DETAIL, DETAIL[:3], DETAIL[:2]), start=1):
        if level > 1:
            counts = counts.groupBy(*used).agg(F.sum("n_members").alias("n_members"))
        shown = [F.col(c) if c in used else F.lit(None).cast("string").alias(c) for c in DETAIL]
        levels.append(counts.filter(F.col("n_members") >= least).select(F.lit(level).alias("level"), *shown, "n_members"))
        counts = counts.filter(F.col("n_members") < least)
    levels[0].unionByName(levels[1]).unionByName(levels[2]).write.parquet(path)
    withheld = counts.agg(F.coalesce(F.sum("n_members"), F.lit(0))).first()[0]
    log.info("member release: %d members withheld", withheld)
    return withheld


def member_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demographics of all members who can be published without being singled out."""
    path = storage.run_dir(spark, "member_release") + "/groups"
    write_release(members_clean(spark, data_dir), path)
    return spark.read.parquet(path)


MEMBER_RELEASE_SQL = CLEAN_CTE + """
, g1 AS (SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, gender, occupation, substr(zip_code, 1, 1) AS region,
                count(*) AS n FROM mc GROUP BY ALL),
g2 AS (SELECT age_band, gender, occupation, CAST(sum(n) AS BIGINT) AS n FROM g1 WHERE n < 5 GROUP BY ALL),
g3 AS (SELECT age_band, gender, CAST(sum(n) AS BIGINT) AS n FROM g2 WHERE n < 5 GROUP BY ALL)
SELECT 1 AS level, age_band, gender, occupation, region, n AS n_members FROM g1 WHERE n >= 5
UNION ALL SELECT 2, age_band, gender, occupation, NULL, n FROM g2 WHERE n >= 5
UNION ALL SELECT 3, age_band, gender, NULL, NULL, n FROM g3 WHERE n >= 5
"""
