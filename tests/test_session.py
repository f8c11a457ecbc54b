"""What written tables leave behind."""

import time

from pyspark.sql import functions as F

from timebill.session import SHUFFLE_CLEANUP, Stash


def shuffle_files(spark):
    """Names of the shuffle files that this process holds on disk."""
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {files.apply(n).getName() for n in range(files.size()) if files.apply(n).getName().startswith("shuffle_")}


def test_stashed_tables_leave_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    grouped = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    kept = Stash(spark, "test-session")(grouped, "grouped")
    until = time.time() + 20
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert kept.count() == 10 and grouped.count() == 10
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
