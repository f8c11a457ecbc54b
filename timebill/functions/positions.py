"""Numbering rows without funnelling a hot key or a whole table into one task.

``numbered_within`` numbers rows per key in a given order. A plain
``row_number`` over ``partitionBy(key)`` sorts every row of a key in one
task, and one case may hold a third of all postings. Here each key is
split into buckets that follow the order (for example the hour of
arrival); rows are numbered per (key, bucket), and each bucket's offset
is the running count of the earlier buckets of its key, computed on the
small table of bucket counts.

``position_by_id`` gives a 1-based position over a whole table in the order
of a unique id. Ids fall into buckets of equal width, so a bucket holds a
bounded number of rows, and its offset is the running count of the buckets
before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered_within(df: DataFrame, key: str, order: list[Column], bucket: Column,
                    out: str = "seq") -> DataFrame:
    """Add ``out`` = 1, 2, ... per ``key`` in ``order``; ``bucket`` must not decrease along ``order``."""
    b = df.withColumn("_bucket", bucket)
    b = b.withColumn("_rn", F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(*order)))
    counts = b.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (b.join(offsets, [key, "_bucket"])
            .withColumn(out, (F.col("_off") + F.col("_rn")).cast("int"))
            .drop("_bucket", "_rn", "_off"))


def position_by_id(df: DataFrame, key: str, out: str = "pos", width: int = 100_000) -> DataFrame:
    """Add a 1-based position ``out`` over all rows in the order of ``key``, a unique whole number."""
    bucketed = df.withColumn("_bucket", F.floor(F.col(key) / width))
    numbered = bucketed.withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (numbered.join(offsets, "_bucket")
            .withColumn(out, (F.col("_off") + F.col("_rn")).cast("bigint"))
            .drop("_bucket", "_rn", "_off"))
