"""The posting job over a stream of time groups.

Messages are read with ``readStream`` and a declared schema. Each micro-batch is posted inside ``foreachBatch`` as a run
of a ``LedgerStore``, by the same code as the batch job. Progress is checkpointed, so a restart resumes after the last
committed batch, and a batch that is repeated changes nothing.

Copies of groups that already posted are dropped; copies of groups that failed are posted again, which retries transient
failures. There is no watermark: late time is billed like any other, at the run's fixed ``as_of``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timebill.config import PostingParams
from timebill.plans.ledger_store import RETRIES, LedgerStore, batch_run, post_run
from timebill.plans.posting import OUTCOME_COLUMNS
from timebill.session import new_run_dir
from timebill.sources import schemas
from timebill.sources.tables import BillingTables, load_tables


@dataclass(frozen=True)
class StreamLayout:
    """Where a posting stream keeps its ledger and its checkpoint."""

    out_dir: str
    checkpoint_dir: str


def post_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables: BillingTables,
               layout: StreamLayout, params: PostingParams) -> None:
    """Post one micro-batch as a run of the ledger."""
    post_run(LedgerStore(spark, layout.out_dir), batch, batch_run(batch_id), tables, params)


def start_posting_stream(spark: SparkSession, source_dir: str, tables: BillingTables, layout: StreamLayout,
                         params: PostingParams = PostingParams(), prior_header: DataFrame | None = None,
                         file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Start the stream over the Parquet files of ``source_dir``; returns the streaming query."""
    reader = (spark.readStream.schema(schemas.TIME_GROUPS).option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    if prior_header is not None:
        LedgerStore(spark, layout.out_dir).start_from(prior_header)

    def each(batch: DataFrame, batch_id: int) -> None:
        post_batch(spark, batch, batch_id, tables, layout, params)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", layout.checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def final_outcomes(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The latest outcome of every group over all committed batches."""
    outcomes = LedgerStore(spark, layout.out_dir).read("outcomes")
    if outcomes is None:
        return spark.createDataFrame([], ", ".join(f"{name} string" for name in OUTCOME_COLUMNS))
    latest = Window.partitionBy("group_id").orderBy(F.col("run").desc())
    return (outcomes.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1)
            .select(*OUTCOME_COLUMNS))


def final_table(spark: SparkSession, layout: StreamLayout, name: str) -> DataFrame:
    """All rows an append-only output holds over all committed batches (without the number of the run)."""
    return LedgerStore(spark, layout.out_dir).read(name).drop("run")


def final_header(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The budget header as the last committed batch left it."""
    return LedgerStore(spark, layout.out_dir).state("budget_header")


def drain_posting_stream(spark: SparkSession, sf_dir: str, prior_header: DataFrame | None = None) -> StreamLayout:
    """Post ``time_groups`` of a folder, one file or a folder of files, as a stream until it is drained."""
    base = new_run_dir(spark, "posting-stream")
    layout = StreamLayout(f"{base}/out", f"{base}/checkpoint")
    source = f"{sf_dir.rstrip('/')}/time_groups.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    is_folder = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
    source, files = (source, "*.parquet") if is_folder else (sf_dir, "time_groups.parquet")
    query = start_posting_stream(spark, source, load_tables(spark, sf_dir), layout,
                                 prior_header=prior_header, file_glob=files)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return layout


def post_time_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The final outcome per group after posting ``time_groups`` as a stream."""
    return final_outcomes(spark, drain_posting_stream(spark, sf_dir))


#: Starts of the quarters at which a year of messages is cut into batches.
QUARTERS = tuple(dt.datetime(2025, month, 1, tzinfo=dt.timezone.utc) for month in (4, 7, 10))


def replay_by_arrival(spark: SparkSession, tables: BillingTables, cuts: tuple[dt.datetime, ...], layout: StreamLayout,
                      params: PostingParams = PostingParams()) -> None:
    """Post a table of messages as the stream would have met it, one micro-batch for each span between ``cuts``.

    Each span lands in the stream's source folder, and the stream is started anew for it from its checkpoint.
    """
    source = f"{new_run_dir(spark, 'landing')}/time_groups"
    posted_at = F.col("posted_at")
    for start, end in zip((None, *cuts), (*cuts, None), strict=True):
        inside = (F.lit(True) if start is None else posted_at >= F.lit(start)) & (F.lit(True) if end is None else posted_at < F.lit(end))
        tables.time_groups.where(inside).write.mode("append").parquet(source)
        query = start_posting_stream(spark, source, tables, layout, params)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def state_changes(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """What every micro-batch changed in the state: the groups that it posted and the new greatest number of each case."""
    store, batch = LedgerStore(spark, layout.out_dir), (F.floor(F.col("run") / RETRIES) + 1).cast("int").alias("batch")
    groups = store.read("posted_group_changes").select(batch, "group_id", F.lit(None).cast("bigint").alias("case_id"), F.lit(None).cast("int").alias("b_l_seq_number"))
    return groups.union(store.read("case_number_changes").select(batch, F.lit(None).cast("string"), "case_id", "b_l_seq_number"))


def posting_stream_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The changes of the stream's state when the messages of 2025 arrive in quarterly batches."""
    base = new_run_dir(spark, "posting-stream-state")
    layout = StreamLayout(f"{base}/out", f"{base}/checkpoint")
    replay_by_arrival(spark, load_tables(spark, sf_dir), QUARTERS, layout)
    return state_changes(spark, layout)
