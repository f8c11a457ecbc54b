"""Session settings and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "timebill",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # One case or fee earner may hold a third of all postings: split a
        # join partition once it is 4x the median and over 256 MB.
        .config("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "4")
        .config("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "256m")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as ``spark.checkpoint.dir`` names it.

    A local session without that setting gets a fresh private folder. On a cluster every machine would write to its
    own disk, so there the setting is required.
    """
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not found:
        master = spark.sparkContext.master
        if not re.match(r"local(\[|$)", master):
            raise ValueError(f"spark.checkpoint.dir must name a folder that all machines of {master} share")
        found = f"file:{tempfile.mkdtemp(prefix='timebill-')}"
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """The path of a folder of its own for one run, under the shared checkpoint folder. Spark's writers make it."""
    return f"{shared_dir(spark)}/timebill/{label}/{uuid.uuid4().hex}"


#: With this, Spark removes the shuffle files of a query as it ends. Without, they stay until the driver's garbage collector
#: finds the query, which may be after the whole run.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_table(df, path: str) -> None:
    """Write a table to a new folder. Its shuffle files go at once, so a run of many tables holds those of one at a time."""
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


class Stash:
    """Writes intermediate tables once to the shared folder and reads them back.

    A posting run feeds several sinks from the same per-group and
    per-request tables. Writing them once cuts the lineage (a lost
    executor re-reads the files instead of recomputing every upstream
    join) and keeps each sink's plan small.
    """

    def __init__(self, spark: SparkSession, label: str = "stash"):
        self.spark = spark
        self.base = new_run_dir(spark, label)
        self.count = 0

    def __call__(self, df, name: str):
        self.count += 1
        path = f"{self.base}/{self.count}-{name}"
        write_table(df, path)
        return self.spark.read.parquet(path)


def lazy(df, name: str):
    """A stash that keeps the plan as it is (for tests and single outputs)."""
    return df
