"""Where jobs keep the files they write: outputs, staged copies and streaming checkpoints.

Everything goes below the session's ``spark.checkpoint.dir``, the folder a cluster shares
between all executors.  Only a local-mode session without that setting falls back to a
fresh temporary folder, which is then also registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's files, taken from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="cinestream-")
        sc.setCheckpointDir(root)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/cinestream/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once, write it as parquet in a new shared folder and read it back.

    Cuts the lineage like ``checkpoint()`` but in one pass (an eager ``checkpoint()`` of an
    unpersisted DataFrame computes it twice) and stores it columnar and compressed.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def replace(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder beside ``path``, then put it in the place of ``path``.

    Until the new version is complete nothing at ``path`` changes, so a failed write leaves
    the earlier version whole, and the new one may be computed from it.  The earlier version
    stays beside it as ``<path>.replaced-<id>`` for its owner to remove.
    """
    run = uuid.uuid4().hex
    new, old = f"{path}.new-{run}", f"{path}.replaced-{run}"
    write(new)
    new, old, current = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (new, old, path))
    files = current.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(current) and not files.rename(current, old):
        raise OSError(f"the earlier version at {path} could not be set aside")
    if not files.rename(new, current):
        raise OSError(f"the new version of {path} is complete but could not be put in place")


class RollingState:
    """One intermediate table of an iterative job: each stored version replaces the last.

    A version is removed once the next one is complete, so a long run keeps one copy on the
    shared storage, and the plan of every round starts from a plain parquet scan.
    """

    def __init__(self, name: str):
        self.name = name
        self.path: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        return spark.read.parquet(self.write(spark, df.write.parquet))

    def write(self, spark: SparkSession, save: Callable[[str], None]) -> str:
        """Let ``save`` fill a new folder, remove the last version and return the new folder."""
        path = run_dir(spark, self.name)
        save(path)
        if self.path:
            old = spark._jvm.org.apache.hadoop.fs.Path(self.path)
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
        self.path = path
        return path
