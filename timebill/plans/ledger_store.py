"""A ledger on disk that grows run by run, with the state that the next run starts from.

A run posts one set of messages: a micro-batch of the stream, a whole table, or the retry queue. It writes its outputs to
folders of its own and reads the state, never the ledgers of earlier runs. The state is four tables with one row for
each key: the groups that have posted, the greatest line number of each case, the budget header, and the groups that
wait for another attempt. Each run adds the rows that it changes. Every ``COMPACT_AFTER`` runs the changes are folded
into a snapshot, so a run reads one snapshot and a bounded number of changes.

A run may be repeated after a crash. What it has written completely is kept, what is half-written is passed over, and it
reads only what runs before it have left. So repeating it changes nothing, and nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timebill.config import PostingParams
from timebill.operators import ledger as L
from timebill.plans.posting import HEADER_SCHEMA, OUTCOME_COLUMNS, TRANSIENT, PostingRun
from timebill.session import Stash, write_table
from timebill.sources.tables import BillingTables

#: Runs whose changes are folded into one snapshot.
COMPACT_AFTER = 16
#: Runs of the retry queue that fit between two micro-batches.
RETRIES = 1000

#: State tables: what they hold for each key, the first column.
STATE = {
    "posted_group": "group_id string",
    "case_number": "case_id bigint, b_l_seq_number int",
    "budget_header": HEADER_SCHEMA,
    "retry_queue": "group_id string, waiting boolean, reason string, failing_tag_pos int",
}


@dataclass(frozen=True)
class LedgerStore:
    """The folder of a ledger. Runs have numbers; a later run has a greater one."""

    spark: SparkSession
    folder: str

    # ------------------------------------------------------------ files

    def _path(self, path: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _folders(self, path: str) -> list[str]:
        folder, fs = self._path(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()) if fs.exists(folder) else []

    def _complete(self, path: str) -> str | None:
        """The attempt under a run's folder that was written to its end; None if there is none."""
        for name in self._folders(path):
            marker, fs = self._path(f"{path}/{name}/_SUCCESS")
            if fs.exists(marker):
                return f"{path}/{name}"
        return None

    def runs(self, table: str) -> dict[int, str]:
        """Folders of the complete runs of a table, by number."""
        root = f"{self.folder.rstrip('/')}/{table}"
        found = {int(name.split("=", 1)[1]): self._complete(f"{root}/{name}") for name in self._folders(root) if name.startswith("run=")}
        return {run: path for run, path in sorted(found.items()) if path}

    def write(self, table: str, run: int, rows: DataFrame) -> None:
        """Write a run's part of a table, unless a complete one is there."""
        path = f"{self.folder.rstrip('/')}/{table}/run={run}"
        if self._complete(path) is None:
            write_table(rows, f"{path}/attempt={uuid.uuid4().hex}")

    def read(self, table: str, after: int | None = None, before: int | None = None) -> DataFrame | None:
        """Rows of a table with their ``run``, of runs between the two; None if there are none."""
        paths = [path for run, path in self.runs(table).items() if (after is None or run > after) and (before is None or run < before)]
        if not paths:
            return None
        return self.spark.read.option("basePath", f"{self.folder.rstrip('/')}/{table}").parquet(*paths).drop("attempt")

    # ------------------------------------------------------------ state

    def state(self, table: str, before: int | None = None) -> DataFrame:
        """A state table as the runs under ``before`` left it: the latest row of each key."""
        columns = [field.split()[0] for field in STATE[table].split(", ")]
        snapshots = [run for run in self.runs(f"{table}_snapshot") if before is None or run < before]
        last = snapshots[-1] if snapshots else None
        changes = self.read(f"{table}_changes", last, before)
        known = self.read(f"{table}_snapshot", last - 1, last + 1) if snapshots else None
        parts = [part.select("run", *columns) for part in (known, changes) if part is not None]
        if not parts:
            return self.spark.createDataFrame([], STATE[table])
        if changes is None:
            return parts[0].select(*columns)
        both = parts[0] if len(parts) == 1 else parts[0].union(parts[1])
        if columns[1:]:
            return both.groupBy(columns[0]).agg(F.max_by(F.struct(*columns[1:]), "run").alias("latest")).select(columns[0], "latest.*")
        return both.select(*columns).distinct()

    def change(self, table: str, run: int, rows: DataFrame) -> None:
        """Add a run's changes, and a snapshot once there are enough changes since the last."""
        self.write(f"{table}_changes", run, rows)
        last = max((r for r in self.runs(f"{table}_snapshot") if r < run), default=-1)
        if sum(last < r <= run for r in self.runs(f"{table}_changes")) >= COMPACT_AFTER:
            self.write(f"{table}_snapshot", run, self.state(table, run + 1))

    def start_from(self, header: DataFrame | None = None, lines: DataFrame | None = None) -> None:
        """Take over the budget header and the line numbers of another ledger, before the first run."""
        if header is not None:
            self.write("budget_header_snapshot", -1, header.select("case_id", "budget_edit_date"))
        if lines is not None:
            self.write("case_number_snapshot", -1, lines.groupBy("case_id").agg(F.max("b_l_seq_number").alias("b_l_seq_number")))

    def next_retry(self) -> int:
        """The number of a retry run now: after the last complete run and before the next micro-batch."""
        last = max(self.runs("outcomes"), default=-1)
        if last < 0 or (last + 1) % RETRIES == 0:
            raise ValueError("nothing was posted yet" if last < 0 else f"{RETRIES - 1} retries since the last batch: post a new one first")
        return last + 1


def batch_run(batch_id: int) -> int:
    """The run number of a micro-batch."""
    return batch_id * RETRIES


def post_run(store: LedgerStore, messages: DataFrame, run: int, tables: BillingTables, params: PostingParams = PostingParams(),
             among: DataFrame | None = None) -> PostingRun:
    """Post messages as a run of the ledger, if given only those of the groups ``among``; returns its tables.

    Copies of groups that have posted are ignored. Groups that fail for a reason that may clear up wait in the retry
    queue; those that post, or fail for good, leave it. The outcomes are written last: they mark the run as complete.
    """
    def fresh(facts: DataFrame) -> DataFrame:
        facts = facts.join(store.state("posted_group", run), "group_id", "left_anti")
        return facts if among is None else facts.join(among, "group_id", "left_semi")

    posting = PostingRun(BillingTables(**{**tables.as_dict(), "time_groups": messages}), params, store.state("case_number", run),
                         stash=Stash(store.spark, f"run-{run}"), only=fresh)
    posted, outcomes = posting.posted, posting.outcomes.select(*OUTCOME_COLUMNS)
    store.write("budget_line", run, posting.budget_lines)
    store.write("time_registration", run, posting.registrations_beside(store.read("budget_line", run - 1, run + 1)))
    store.write("posted_request", run, L.budget_lines(posted, params, ("group_id", F.col("tag_pos").cast("int").alias("tag_pos"))).select(
        "group_id", "tag_pos", "case_id", "b_l_seq_number", "b_l_amount"))
    store.write("tag_delete", run, posting.tag_deletes)
    store.change("posted_group", run, posted.select("group_id").distinct())
    store.change("case_number", run, posted.groupBy("case_id").agg(F.max("b_l_seq_number").alias("b_l_seq_number")))
    store.change("budget_header", run, posting.budget_header(store.spark.createDataFrame([], HEADER_SCHEMA)))
    waiting = store.state("retry_queue", run).where("waiting").select("group_id", F.lit(True).alias("waited"))
    failed = posting.failures.select("group_id", "failing_tag_pos")
    transient = F.col("status") == TRANSIENT
    store.change("retry_queue", run, outcomes.join(waiting, "group_id", "left").where(transient | F.col("waited")).join(failed, "group_id", "left").select(
        "group_id", transient.alias("waiting"), F.when(transient, F.col("reason")).alias("reason"), F.when(transient, F.col("failing_tag_pos")).alias("failing_tag_pos")))
    store.write("outcomes", run, outcomes)
    return posting


RETRIED = "group_id string, tag_pos int, case_id bigint, first_reason string, status string, reason string, b_l_seq_number int, b_l_amount decimal(14,2)"


def retry_waiting(store: LedgerStore, tables: BillingTables, params: PostingParams = PostingParams()) -> DataFrame:
    """Post the groups of the retry queue again, for example after the master data was mended. All others stay as they are.

    Returns one row for each posting request of these groups: why the group had failed, how it fared now, and the number
    and amount of its new budget line, if any. New lines carry on the numbers of each case.
    """
    run = store.next_retry()
    queue = store.state("retry_queue", run).where("waiting").select("group_id", F.col("reason").alias("first_reason"))
    posting = post_run(store, tables.time_groups, run, tables, params, among=queue)
    lines = store.read("posted_request", run - 1, run + 1).drop("run", "case_id")
    outcomes = store.read("outcomes", run - 1, run + 1).select("group_id", "status", "reason")
    return (posting.requests.select("group_id", "tag_pos", "case_id").join(queue, "group_id").join(outcomes, "group_id")
            .join(lines, ["group_id", "tag_pos"], "left").select(*[field.split()[0] for field in RETRIED.split(", ")]))
