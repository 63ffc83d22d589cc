"""Session helpers: where jobs keep their work and how a session is built."""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder.

    It is the folder named by ``spark.checkpoint.dir``. A local session without
    one, whose executors are the driver itself, works in its warehouse folder;
    on a cluster the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A location under the shared folder for a job's written tables."""
    return "/".join([shared_dir(spark), "firmlens", *parts])


def source_work_path(spark: SparkSession, job: str, source: str, *parts: str) -> str:
    """A job's default output folder for one source (keyed by a short hash of the source)."""
    key = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, job, key, *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, keeping any folder already set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_path(spark, "checkpoints"))


class WorkTables:
    """Parquet tables a job writes for itself, to cut lineage and to read a result more than once.

    They lie in a new folder of the shared work folder, so a lost executor costs no
    finished step. ``remove`` frees one that is no longer read; the rest goes when the
    application ends.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = work_path(spark, "work", f"{label}-{uuid.uuid4().hex}")
        self._folder, self._fs = self._resolved(self.root)
        self._fs.deleteOnExit(self._folder)

    def _resolved(self, path: str):
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return folder, folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """``df``, written and read back."""
        df.write.parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def remove(self, name: str) -> None:
        """Delete a table written here."""
        folder, fs = self._resolved(f"{self.root}/{name}")
        fs.delete(folder, True)


def build_session(app_name: str = "firmlens", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on, as the jobs are tuned for it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
