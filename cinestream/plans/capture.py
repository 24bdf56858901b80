"""The keyword capture with its many small files merged by hour.

The capture leaves a file for every ten seconds with a match.  Compaction copies the lines of
finished files into one folder per run, few files an hour, then notes in a ledger which files it
has copied, and only then removes those.  Readers follow the ledger, so a run that stops at any
point neither loses nor repeats a line: without a note its copy does not count, and with one its
small files are skipped by the next run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestream import storage
from cinestream.plans.posts import TOKENS_SQL, phrase_sql
from cinestream.functions.keywords import TRACKED_PHRASES
from cinestream.streaming import jobs
from cinestream.streaming.sinks import run_until_caught_up
from cinestream.streaming.sources import POST_SCHEMA, table_stream

HOUR = 3600


class CompactedCapture:
    """A capture in a new folder of its own, and what has been merged of it."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        base = storage.run_dir(spark, "compacted_capture")
        self.small, self.checkpoint = f"{base}/capture", f"{base}/checkpoint"
        self.hours, self.ledger = f"{base}/hours", f"{base}/ledger"

    def take(self, posts: DataFrame) -> None:
        """Capture the matching lines of the stream ``posts`` that are new since the last call."""
        run_until_caught_up(jobs.keyword_capture(posts, self.small, self.checkpoint, trigger={"availableNow": True}))

    def compact(self) -> int:
        """Merge the files captured since the last complete run; returns how many there were."""
        # The capture's own log lists its complete files, those removed since too.
        captured = set(self.spark.read.text(self.small).inputFiles())
        merged = {r.file for r in self._merged().select("file").collect()}
        waiting = sorted(captured - merged)
        if waiting:
            run = uuid.uuid4().hex
            self._copy(waiting, run)
            self._note(waiting, run)
        self._remove(captured)
        return len(waiting)

    def read(self) -> DataFrame:
        """``(hour, bucket, line)`` of every merged line."""
        runs = [r.run for r in self._merged().select("run").distinct().collect()]
        schema = "bucket bigint, line string, hour_start bigint"
        if runs:
            reader = self.spark.read.schema(schema).option("basePath", self.hours)
            lines = reader.parquet(*[f"{self.hours}/run={run}" for run in runs])
        else:
            lines = self.spark.createDataFrame([], schema)
        return lines.select(F.timestamp_seconds("hour_start").alias("hour"), "bucket", "line")

    def _merged(self) -> DataFrame:
        files = self._files(self.ledger)
        schema = "run string, file string"
        if not files.exists(self._path(self.ledger)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.ledger)

    def _copy(self, files: list[str], run: str) -> None:
        lines = self.spark.read.option("lineSep", "\n").text(files)
        bucket = F.regexp_extract(F.col("_metadata.file_path"), r"/bucket=(-?\d+)/", 1).cast("bigint")
        lines = lines.select(bucket.alias("bucket"), F.col("value").alias("line"))
        lines = lines.withColumn("hour_start", F.col("bucket") - F.pmod("bucket", F.lit(HOUR)))
        # Lines of an hour come together, in more than one task only if there are very many.
        lines.hint("rebalance", "hour_start").write.partitionBy("hour_start").parquet(f"{self.hours}/run={run}")

    def _note(self, files: list[str], run: str) -> None:
        # One file, so that the note appears as a whole or not at all.
        notes = self.spark.createDataFrame([(run, f) for f in files], "run string, file string")
        notes.coalesce(1).write.mode("append").parquet(self.ledger)

    def _remove(self, files: set[str]) -> None:
        """Remove small files that this capture wrote and that are in the ledger by now."""
        for file in files:
            path = self._path(file)
            self._files(file).delete(path, False)

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(name)

    def _files(self, name: str):
        return self._path(name).getFileSystem(self.spark._jsc.hadoopConfiguration())


def capture_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the post feed, merge the small files by hour and read the lines back."""
    capture = CompactedCapture(spark)
    capture.take(table_stream(spark, data_dir, "posts", POST_SCHEMA))
    capture.compact()
    return capture.read()


CAPTURE_COMPACTION_SQL = f"""
SELECT date_trunc('hour', created_at) AS hour, CAST(floor(epoch_us(created_at) / 10000000) * 10 AS BIGINT) AS bucket,
       unnest(string_split(text, chr(10))) AS line
FROM (SELECT created_at, text, {TOKENS_SQL} AS toks FROM posts)
WHERE {" OR ".join(phrase_sql(p) for p in TRACKED_PHRASES)}
"""
