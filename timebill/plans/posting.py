"""The posting job: every time group in, ledgers and one outcome per group out.

Stages are lazy DataFrames, so Catalyst sees one plan from the scan of
``time_groups`` to each sink. Rates and discounts are found once per
distinct (case, work code, login) and joined back to the postings. When
several sinks are written, the per-group and per-request tables are
checkpointed once so the sinks do not recompute them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timebill.config import PostingParams
from timebill.functions.money import overflows
from timebill.operators import discounts as D
from timebill.operators import intake as I
from timebill.operators import ledger as L
from timebill.operators import rates as R
from timebill.operators.narratives import with_narratives
from timebill.sources.conformance import require_conformance
from timebill.session import Stash, lazy, new_run_dir, write_table
from timebill.sources.messages import faulty_bodies, parse_messages
from timebill.sources.tables import BillingTables, load_tables

SUCCESS, PERMANENT, TRANSIENT = "SUCCESS", "PERMANENT_FAILURE", "TRANSIENT_FAILURE"
NULL_PRICE, AMBIGUOUS_PAYER, NO_CURRENCY, NO_RATE, BAD_DISCOUNT, OVERFLOW = (
    "NULL_PRICE", "AMBIGUOUS_PAYER", "NO_CURRENCY", "NO_RATE", "BAD_DISCOUNT", "OVERFLOW")
TRANSIENT_REASONS = (NULL_PRICE, AMBIGUOUS_PAYER, BAD_DISCOUNT, OVERFLOW)

OUTCOME_COLUMNS = ["group_id", "status", "reason", "message"]


def _request_reason() -> Column:
    """The first failing check of a priced request, in the order the ledger write meets them."""
    return (F.when(F.col("null_price"), F.lit(NULL_PRICE))
            .when(F.col("ambiguous"), F.lit(AMBIGUOUS_PAYER))
            .when(F.col("currency_id").isNull(), F.lit(NO_CURRENCY))
            .when(F.col("rate").isNull(), F.lit(NO_RATE))
            .when(F.col("bad_discount"), F.lit(BAD_DISCOUNT))
            .when(F.col("_overflow"), F.lit(OVERFLOW)))


def _overflow() -> Column:
    """True when a value of the charge does not fit its ledger column."""
    checks = [
        F.col("chargeable_secs").isNotNull() & F.col("chargeable_hours").isNull(),
        F.col("worked_secs").isNotNull() & F.col("worked_hours").isNull(),
        F.coalesce(F.col("_gross_overflow"), F.lit(False)),
        F.coalesce(F.col("_adj_overflow"), F.lit(False)),
        overflows(F.round("rate", 2), "decimal(14,2)"),
        overflows(F.round("gross", 2), "decimal(14,2)"),
        overflows(F.round("net", 2), "decimal(14,2)"),
        overflows(F.col("_discount_amount"), "decimal(14,2)"),
        overflows(F.col("_discount_pct"), "decimal(10,6)"),
        overflows(F.col("_effective_rate"), "decimal(14,2)"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


#: What a charge needs of its group. Requests hold it, so they needn't meet their groups again.
GROUP_FACTS = ("first_posted_at", "worked_secs", "chargeable_secs", "activity_date")


def price_requests(requests: DataFrame, triples: DataFrame, t: BillingTables,
                   params: PostingParams, stash=lazy) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Rate, currency, discount and money of every request of a group whose tags all matched.

    ``triples`` are the distinct requests for rates. ``stash`` keeps their rates, with all tiers that a charge may reach.
    So requests are shuffled before they hold any money, and the charge follows from what a request holds.
    """
    stages = R.rate_stages(triples, t, params, stash)
    stages["case_currency"] = R.case_currency(t.cases, t.case_roles, t.actors, params)
    stages["system_currency"] = R.system_currency(t.currencies)
    rated = R.with_currency(stages["rate_cascade"], stages["case_currency"], stages["system_currency"], params)
    stages["currency_cascade"] = rated.select(*R.REQUEST, "currency_id", "ambiguous")
    stages.update(D.discount_stages(triples, t.cases, t.case_roles, t.discount_rules, params))
    ladders = stash(D.tier_ladders(stages["deciding_discounts"]), "tiers")
    rates = stash(rated.join(ladders, ["case_id", "work_code"], "left"), "request_rates")
    complete = I.complete_requests(requests.drop("name"))
    priced = D.with_reached_tier(D.with_gross(I.with_hours(complete.join(rates, R.REQUEST, "left"))))
    stages["discount_tier"] = D.discount_tier(priced)
    charged = D.charge_metrics(D.total_charge(priced))
    charged = charged.withColumn("_overflow", _overflow()).withColumn("request_reason", _request_reason())
    # Reasons are settled, so the values can be kept as narrow as the ledger's.
    narrow = {name: F.round(name, scale).try_cast(f"decimal({precision},{scale})") for name, (precision, scale) in L.CHARGE_DIGITS.items()}
    return charged.withColumns(narrow).select(*L.LINE_FACTS, "tag_count", "bad_discount", "request_reason"), stages


def group_failures(charged: DataFrame) -> DataFrame:
    """Per group with priced requests: the first failing request in tag order, or NULLs."""
    first = F.min(F.when(F.col("request_reason").isNotNull(), F.struct("tag_pos", "request_reason")))
    return (charged.groupBy("group_id").agg(first.alias("_f"))
            .select("group_id", F.col("_f.tag_pos").alias("failing_tag_pos"),
                    F.col("_f.request_reason").alias("reason")))


def _message() -> Column:
    r = F.col("reason")
    return (F.when(r == I.NO_TAGS, F.lit("no tag on the case folder path"))
            .when(r == I.NO_ROWS, F.lit("the group has no time rows"))
            .when(r == I.BAD_WORK_CODE, F.concat(F.lit("time rows have mixed or missing work codes: "), F.col("codes_seen")))
            .when(r == I.UNKNOWN_USER, F.concat(F.lit("unknown user: "), F.coalesce("external_id", F.lit("null"))))
            .when(r == I.UNKNOWN_CASE, F.concat(F.lit("unknown cases: "), F.col("_unknown_names")))
            .when(r == NULL_PRICE, F.concat(F.lit("price list row without a price for case "), F.col("_f_name")))
            .when(r == AMBIGUOUS_PAYER, F.concat(F.lit("several first paying clients on case "), F.col("_f_name")))
            .when(r == NO_CURRENCY, F.concat(F.lit("no currency for case "), F.col("_f_name")))
            .when(r == NO_RATE, F.concat(F.lit("no hourly rate for "), F.col("login")))
            .when(r == BAD_DISCOUNT, F.concat(F.lit("discount cannot be applied on case "), F.col("_f_name")))
            .when(r == OVERFLOW, F.concat(F.lit("a charge value is too large on case "), F.col("_f_name"))))


def outcomes(checked: DataFrame, requests: DataFrame, failures: DataFrame) -> DataFrame:
    """One status, reason and message per group."""
    unknown = I.unknown_tag_report(requests).select("group_id", F.col("names").alias("_unknown_names"))
    names = requests.select("group_id", F.col("tag_pos").alias("failing_tag_pos"), F.col("name").alias("_f_name"))
    fails = failures.select("group_id", "failing_tag_pos", F.col("reason").alias("_req_reason"))
    x = (checked.select("group_id", "external_id", "login", "codes_seen", F.col("reason").alias("_intake"))
         .join(unknown, "group_id", "left")
         .join(fails, "group_id", "left")
         .join(names, ["group_id", "failing_tag_pos"], "left"))
    reason = F.coalesce(F.col("_intake"), F.when(F.col("_unknown_names").isNotNull(), F.lit(I.UNKNOWN_CASE)),
                        F.col("_req_reason"))
    x = x.withColumn("reason", reason)
    status = (F.when(F.col("reason").isNull() | (F.col("reason") == I.NO_TAGS), F.lit(SUCCESS))
              .when(F.col("reason").isin(*TRANSIENT_REASONS), F.lit(TRANSIENT))
              .otherwise(F.lit(PERMANENT)))
    return x.select("group_id", status.alias("status"), "reason", _message().alias("message"))


class PostingRun:
    """The tables of one posting run, built on first use.

    ``stash`` decides how shared intermediate tables are kept: written
    once to the shared folder (``Stash``) when several outputs read them,
    or left as plans (``lazy``). The per-group facts, the posting
    requests, the priced requests and the posted lines are each stashed
    once, so every output plan starts from a few file scans.

    ``only`` takes the facts of all groups and returns those of the groups
    to post. So groups are chosen without shuffling their whole messages.
    """

    def __init__(self, t: BillingTables, params: PostingParams = PostingParams(),
                 existing_lines: DataFrame | None = None, stash=lazy, only=None):
        require_conformance(t.as_dict())
        self.t = t
        self.params = params
        self.existing_lines = existing_lines
        self._stash = stash
        self._only = only or (lambda facts: facts)
        self._memo: dict[str, DataFrame] = {}
        self.stages: dict[str, DataFrame] = {}

    def at(self, as_of: dt.datetime) -> PostingRun:
        """The same messages posted at another date. What doesn't depend on prices is shared."""
        other = PostingRun(self.t, replace(self.params, as_of=as_of), self.existing_lines, self._stash)
        other._memo = {"checked": self.checked, "requests": self.requests, "rate_requests": self.rate_requests}
        return other

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = self._stash(build(), name)
        return self._memo[name]

    @property
    def checked(self) -> DataFrame:
        """One row per distinct group with its intake facts, login and intake reason."""
        def build():
            facts = I.distinct_groups(I.group_facts(self.t.time_groups, self.params), I.POSTING_FACTS)
            return I.with_intake_reason(I.with_login(I.with_hours(self._only(facts)), self.t.persons)).drop("user_email")
        return self._once("checked", build)

    @property
    def requests(self) -> DataFrame:
        return self._once("requests", lambda: I.posting_requests(self.checked, self.t.cases, *GROUP_FACTS))

    @property
    def rate_requests(self) -> DataFrame:
        """The distinct requests for rates, which every price and discount search starts from."""
        return self._once("rate_requests", lambda: I.rate_requests(self.requests))

    @property
    def charged(self) -> DataFrame:
        """Every request of a complete group with rate, currency, discount, money and reason."""
        def build():
            charged, stages = price_requests(self.requests, self.rate_requests, self.t, self.params, self._stash)
            self.stages.update(stages)
            return charged
        if "charged" not in self._memo:
            self._once("charged", build)
        return self._memo["charged"]

    def stage(self, name: str) -> DataFrame:
        """One named pricing stage (rates, currencies, discounts) of this run."""
        if name not in self.stages:
            _, stages = price_requests(self.requests, self.rate_requests, self.t, self.params)
            for k, v in stages.items():
                self.stages.setdefault(k, v)
        return self.stages[name]

    @property
    def failures(self) -> DataFrame:
        return group_failures(self.charged)

    @property
    def outcomes(self) -> DataFrame:
        return self._once("outcomes", lambda: outcomes(self.checked, self.requests, self.failures))

    @property
    def all_or_nothing(self) -> DataFrame:
        """Groups that reached pricing, with their first failing request (NULL when none)."""
        return self.failures

    @property
    def posted(self) -> DataFrame:
        """Priced requests of groups that post, numbered per case, without narratives."""
        def build():
            lines = I.of_sound_groups(self.charged, F.col("request_reason").isNull())
            return L.budget_line_sequence(lines.select(*L.LINE_FACTS), self.existing_lines)
        return self._once("posted", build)

    @property
    def narrated(self) -> DataFrame:
        """The posted lines with the texts of their groups. Texts are shuffled, but no time rows.

        With a summary the two ledgers have different texts, which are made once and kept for both.
        """
        def build():
            texts = with_narratives(I.group_facts(self.t.time_groups, self.params), summary=self.params.add_summary,
                                    override=self.params.comment_override, total_col="total_secs")
            # Without a summary both texts are equal: keep one.
            kept = ("charge_narrative", "registration_narrative") if self.params.add_summary else ("charge_narrative",)
            # An inner join, because a semi-join would be moved before the texts are made and shuffle the time rows.
            told = texts.select("group_id", "posted_at", *kept).join(self.posted.select("group_id").distinct(), "group_id")
            return self.posted.join(I.distinct_groups(told, kept).select("group_id", *kept), "group_id")
        if self.params.add_summary:
            return self._once("narrated", build)
        return build()

    @property
    def budget_lines(self) -> DataFrame:
        return L.budget_lines(self.narrated, self.params, comment="charge_narrative")

    @property
    def time_registrations(self) -> DataFrame:
        lines, name = self.narrated, "registration_narrative"
        return L.time_registrations(lines if name in lines.columns else lines.withColumn(name, F.col("charge_narrative")), self.params)

    def registrations_beside(self, budget_lines: DataFrame) -> DataFrame:
        """The time registrations of the run's written budget lines. Without a summary they share the text of the lines."""
        return self.time_registrations if self.params.add_summary else L.registrations_of_lines(budget_lines, self.params)

    @property
    def tag_deletes(self) -> DataFrame:
        return I.tag_delete(self.requests)

    def budget_header(self, prior: DataFrame) -> DataFrame:
        return L.budget_header_upsert(prior, self.posted, self.params)


HEADER_SCHEMA = "case_id bigint, budget_edit_date timestamp_ntz"


def write_posting(run: PostingRun, out_dir: str, prior_header: DataFrame | None = None) -> dict[str, str]:
    """Write every sink of a run under ``out_dir``, a new folder; returns the table paths.

    Rejected (permanent) and retryable (transient) groups go to tables of
    their own. The budget header starts from ``prior_header``, or from none.
    """
    outs = run.outcomes
    if prior_header is None:
        prior_header = outs.sparkSession.createDataFrame([], HEADER_SCHEMA)
    retry = outs.where(F.col("status") == TRANSIENT).join(run.failures.select("group_id", "failing_tag_pos"), "group_id")
    paths = {"budget_line": f"{out_dir.rstrip('/')}/budget_line"}
    write_table(run.budget_lines, paths["budget_line"])
    sinks = {
        "time_registration": run.registrations_beside(outs.sparkSession.read.parquet(paths["budget_line"])),
        "budget_header": run.budget_header(prior_header),
        "tag_delete": run.tag_deletes,
        "rejected": outs.where(F.col("status") == PERMANENT),
        "retry_queue": retry,
        "outcomes": outs,
    }
    for name, table in sinks.items():
        paths[name] = f"{out_dir.rstrip('/')}/{name}"
        write_table(table, paths[name])
    return paths


# ---------------------------------------------------------------- jobs over a folder of tables

def posting_run(spark, sf_dir: str, params: PostingParams = PostingParams()) -> PostingRun:
    """A posting run over a folder of tables, stashing its shared tables in the shared folder."""
    return PostingRun(load_tables(spark, sf_dir), params, stash=Stash(spark, "posting"))


def post_time(spark, sf_dir: str) -> DataFrame:
    """Post all time and write every ledger to a new run folder.

    Returns the written outcomes: per distinct group its status, reason and a message naming the offending value.
    """
    paths = write_posting(posting_run(spark, sf_dir), new_run_dir(spark, "posted"))
    return spark.read.parquet(paths["outcomes"]).select(*OUTCOME_COLUMNS)


def budget_line_append(spark, sf_dir: str) -> DataFrame:
    """The budget lines written for the groups that post, read back from their table."""
    return Stash(spark, "posted")(posting_run(spark, sf_dir).budget_lines, "budget_line")


def time_registration_append(spark, sf_dir: str) -> DataFrame:
    """The time registrations written with the budget lines, one each, read back from their table."""
    return Stash(spark, "posted")(posting_run(spark, sf_dir).time_registrations, "time_registration")


def budget_line_sequence(spark, sf_dir: str) -> DataFrame:
    """Sequence numbers per case of the posted requests, in arrival order, from an empty ledger."""
    return posting_run(spark, sf_dir).posted.select("group_id", F.col("tag_pos").cast("int"), "case_id",
                                                     "b_l_seq_number")


LEDGER_COLUMNS = ["group_id", "tag_pos", "case_id", "b_l_seq_number", "work_code_id", "b_l_amount", "currency_id"]


def post_onto_ledger(t: BillingTables, ledger: DataFrame, split: dt.datetime, stash: Stash,
                     params: PostingParams = PostingParams()) -> DataFrame:
    """Post all time in two runs, each onto the ledger that it finds, and return the ledger afterwards.

    Groups first delivered before ``split`` go first. Old lines stay as they are, with a NULL group and tag. New lines
    carry on from each case's greatest number. ``split`` only decides what is posted when, not what comes out, as long
    as it parts the groups by the time of their first delivery.
    """
    spark = ledger.sparkSession
    ledger = ledger.select(F.lit(None).cast("string").alias("group_id"), F.lit(None).cast("int").alias("tag_pos"),
                           *LEDGER_COLUMNS[2:])
    header = None
    early = F.col("first_posted_at") < F.lit(split)
    for turn in (early, ~early):
        run = PostingRun(t, params, ledger.select("case_id", "b_l_seq_number"), stash, only=lambda facts, turn=turn: facts.where(turn))
        header = spark.read.parquet(write_posting(run, new_run_dir(spark, "posted"), header)["budget_header"])
        lines = L.budget_lines(run.posted, params, ("group_id", F.col("tag_pos").cast("int").alias("tag_pos")))
        ledger = stash(ledger.unionByName(lines.select(*LEDGER_COLUMNS)), "ledger")
    return ledger


def ledger_continuation(spark, sf_dir: str) -> DataFrame:
    """The ledger after all time was posted onto the charges it already held, in two runs parted at mid-2025."""
    ledger = spark.read.parquet(f"{sf_dir.rstrip('/')}/budget_lines.parquet")
    return post_onto_ledger(load_tables(spark, sf_dir), ledger, dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc),
                            Stash(spark, "ledger"))


def post_messages(messages: DataFrame, t: BillingTables, stash: Stash, params: PostingParams = PostingParams()) -> DataFrame:
    """Post time that arrives as JSON messages: ``group_id`` and ``body``. Every message is accounted for.

    Faulty messages go to a table of their own with their unchanged body and fault; nothing of them is posted. Returns
    one row per group: its fault, or the status and reason of posting it. If only some copies of a message are faulty,
    the others are posted.
    """
    spark = messages.sparkSession
    parsed = stash(faulty_bodies(parse_messages(messages)), "parsed_message")
    faulty = stash(parsed.where("fault is not null").select("group_id", "body", "fault"), "faulty_message")
    run = PostingRun(replace(t, time_groups=parsed.where("fault is null").select("message.*")), params, stash=stash)
    outcomes = spark.read.parquet(write_posting(run, new_run_dir(spark, "posted"))["outcomes"]).select("group_id", "status", "reason")
    faults = faulty.groupBy("group_id").agg(F.min("fault").alias("fault")).join(outcomes, "group_id", "left_anti")
    none = F.lit(None).cast("string")
    return faults.select("group_id", "fault", none.alias("status"), none.alias("reason")).union(
        outcomes.select("group_id", none, "status", "reason"))
