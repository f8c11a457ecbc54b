"""Invariants of a posting run, and the stream against the batch job."""

import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from timebill.plans.posting import HEADER_SCHEMA, OUTCOME_COLUMNS, PostingRun, post_onto_ledger
from timebill.session import Stash
from timebill.sources.conformance import SchemaMismatch
from timebill.sources.schemas import TABLES
from timebill.sources.tables import load_tables
from timebill.streaming.posting_stream import (StreamLayout, final_header, final_outcomes, final_table, post_batch,
                                               start_posting_stream)

LINE_KEY = ["case_id", "b_l_seq_number"]


@pytest.fixture(scope="module")
def run(spark, sf_small):
    return PostingRun(load_tables(spark, sf_small), stash=Stash(spark, "test-posting"))


def test_one_outcome_per_group(run):
    outcomes = run.outcomes
    groups = run.t.time_groups.select("group_id").distinct().count()
    assert outcomes.count() == groups
    assert outcomes.select("group_id").distinct().count() == groups
    statuses = {r.status for r in outcomes.select("status").distinct().collect()}
    assert statuses <= {"SUCCESS", "PERMANENT_FAILURE", "TRANSIENT_FAILURE"}


def test_sequence_numbers_have_no_gaps(run):
    per_case = run.budget_lines.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("b_l_seq_number").alias("lo"), F.max("b_l_seq_number").alias("hi"),
        F.count_distinct("b_l_seq_number").alias("d"))
    assert per_case.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0


def test_sequence_follows_arrival(run):
    w = Window.partitionBy("case_id").orderBy("first_posted_at", "group_id", "tag_pos")
    posted = run.posted.withColumn("_expected", F.row_number().over(w))
    assert posted.where(F.col("_expected") != F.col("b_l_seq_number")).count() == 0


def test_one_registration_per_line(run):
    lines, regs = run.budget_lines, run.time_registrations
    assert lines.count() == regs.count()
    assert lines.join(regs, LINE_KEY + ["work_code_id"], "left_anti").count() == 0


def test_failed_groups_write_nothing(run):
    failed = run.outcomes.where(F.col("reason").isNotNull() & (F.col("reason") != "NO_TAGS"))
    assert run.posted.join(failed, "group_id", "left_semi").count() == 0
    ok = run.outcomes.where(F.col("status") == "SUCCESS").where(F.col("reason").isNull())
    assert run.posted.select("group_id").distinct().count() == ok.count()


def test_same_result_under_repartitioning(spark, sf_small, run):
    t = load_tables(spark, sf_small)
    shuffled = t.time_groups.repartition(7, "posted_at")
    other = PostingRun(type(t)(**{**t.as_dict(), "time_groups": shuffled}), stash=Stash(spark, "test-posting-rep"))
    assert other.outcomes.exceptAll(run.outcomes).count() == 0
    assert other.budget_lines.exceptAll(run.budget_lines).count() == 0


def _parts(spark, sf_small, parts: int):
    """time_groups cut into ``parts`` arrival-ordered slices."""
    tg = spark.read.parquet(f"{sf_small}/time_groups.parquet")
    return tg.withColumn("_part", F.ntile(parts).over(Window.orderBy("posted_at", "group_id")))


def _rows(df):
    return sorted(df.collect(), key=repr)


def test_stream_equals_batch_with_restart_and_replay(spark, sf_small, run):
    ranked = _parts(spark, sf_small, 3)
    src = tempfile.mkdtemp(prefix="timebill-stream-src-")
    base = tempfile.mkdtemp(prefix="timebill-stream-")
    layout = StreamLayout(f"{base}/out", f"{base}/checkpoint")
    tables = load_tables(spark, sf_small)
    for i in (1, 2, 3):
        # One micro-batch for each start, the last start finds nothing new and leaves the tables as they are.
        ranked.where(F.col("_part") == i).drop("_part").write.mode("append").parquet(src)
        for _ in range(2 if i == 3 else 1):
            q = start_posting_stream(spark, src, tables, layout)
            q.awaitTermination()
            assert q.exception() is None
    before = _rows(final_table(spark, layout, "budget_line"))
    # Replaying a committed batch rewrites the same rows.
    second = ranked.where(F.col("_part") == 2).drop("_part")
    post_batch(spark, second, 1, tables, layout, run.params)
    after_df = final_table(spark, layout, "budget_line")
    assert _rows(after_df) == before

    outcomes = final_outcomes(spark, layout)
    assert outcomes.exceptAll(run.outcomes.select(*OUTCOME_COLUMNS)).count() == 0
    assert run.outcomes.select(*OUTCOME_COLUMNS).exceptAll(outcomes).count() == 0
    assert after_df.exceptAll(run.budget_lines).count() == 0
    assert run.budget_lines.exceptAll(after_df).count() == 0


def test_posting_onto_a_ledger_carries_on_its_numbers(spark, sf_small, run):
    old = spark.read.parquet(f"{sf_small}/budget_lines.parquet")
    tables = load_tables(spark, sf_small)
    split = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    ledger = post_onto_ledger(tables, old, split, Stash(spark, "test-ledger"))
    assert ledger.where("group_id is null").count() == old.count()
    tops = {r[0]: r[1] for r in old.groupBy("case_id").agg(F.max("b_l_seq_number")).collect()}
    want = {(r.group_id, r.tag_pos): tops.get(r.case_id, 0) + r.b_l_seq_number for r in run.posted.collect()}
    assert {(r.group_id, r.tag_pos): r.b_l_seq_number for r in ledger.where("group_id is not null").collect()} == want


def test_missing_column_stops_posting_before_anything_is_written(spark, sf_small, tmp_path):
    for table in TABLES:
        source = spark.read.parquet(f"{sf_small}/{table}.parquet")
        (source.drop("case_number") if table == "cases" else source).write.parquet(str(tmp_path / f"{table}.parquet"))
    with pytest.raises(SchemaMismatch, match=r"cases\.case_number"):
        load_tables(spark, str(tmp_path))


def test_stream_passes_over_a_half_written_batch(spark, sf_small, tmp_path, run):
    for table in TABLES:
        parts = 3 if table == "time_groups" else 1
        spark.read.parquet(f"{sf_small}/{table}.parquet").repartition(parts).write.parquet(str(tmp_path / f"{table}.parquet"))
    layout = StreamLayout(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    # Made up for the test: what a crash in the middle of a write leaves, a part file and no end mark.
    torn = tmp_path / "out" / "budget_line" / "run=0" / "attempt=0"
    torn.mkdir(parents=True)
    (torn / "part-0.parquet").write_bytes(b"PAR1 torn")
    query = start_posting_stream(spark, str(tmp_path / "time_groups.parquet"), load_tables(spark, str(tmp_path)), layout)
    query.awaitTermination()
    assert query.exception() is None
    assert final_table(spark, layout, "budget_line").count() == run.budget_lines.count()
    header = run.budget_header(spark.createDataFrame([], HEADER_SCHEMA))
    assert _rows(final_header(spark, layout)) == _rows(header)


def test_charges_need_no_more_than_requests_and_their_rates(spark, sf_small):
    stash, read = Stash(spark, "test-reads"), {}

    def kept(df, name):
        read[name] = {re.sub(r".*/(?:\d+-)?([a-z_]+)(?:\.parquet|/part-).*", r"\1", path) for path in df.inputFiles()}
        return stash(df, name)

    PostingRun(load_tables(spark, sf_small), stash=kept).charged
    assert read["charged"] == {"requests", "request_rates"}
    assert {"price_list_rate", "person_rate", "tiers"} <= read["request_rates"]


def test_registrations_follow_from_written_lines(spark, run):
    made = run.registrations_beside(Stash(spark, "test-lines")(run.budget_lines, "budget_line"))
    assert made.dtypes == run.time_registrations.dtypes
    assert made.exceptAll(run.time_registrations).count() == run.time_registrations.exceptAll(made).count() == 0
