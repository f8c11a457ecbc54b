"""Billing reports over one posting run.

Every report reads the run's stashed tables (posted lines, outcomes,
per-group facts), so the posting itself is computed once per run. All
are grouped aggregations with partial (map-side) aggregation, so a case
or fee earner that holds a large share of the lines is combined on the
map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timebill.config import PostingParams
from timebill.operators import ledger as L
from timebill.operators import rates as R
from timebill.plans.posting import TRANSIENT, PostingRun, posting_run
from timebill.session import Stash

PARAMS = PostingParams()
LATE_AFTER_DAYS = 14
DAY_MICROS = 86_400_000_000


def _sum(col: str, dtype: str) -> F.Column:
    return F.sum(col).cast(dtype)


def _lines(run: PostingRun) -> DataFrame:
    """Budget lines with the request facts the reports group by."""
    return L.budget_lines(run.posted, run.params, keep=("group_id", "rate_level", "rate_currency"))


def _payer(run: PostingRun) -> DataFrame:
    t = run.t
    return R.case_price_lists(t.cases, t.case_roles, t.actors, t.price_lists, run.params).select(
        "case_id", "actor_id")


def totals_by_client(lines: DataFrame, payers: DataFrame, keys: tuple[str, ...], sums: dict[str, str]) -> DataFrame:
    """Number of lines and sums (result name to line column) per paying client and ``keys``; client 0 pays for
    cases without one.

    Lines are added up per case first, so a case with a large share of them meets its payer as a few rows.
    """
    per_case = lines.groupBy("case_id", *keys).agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(column).alias(name) for name, column in sums.items()])
    client = F.coalesce("actor_id", F.lit(0).cast("bigint")).alias("actor_id")
    return per_case.join(payers, "case_id", "left").groupBy(client, *keys).agg(
        F.sum("lines").alias("lines"), *[_sum(name, "decimal(24,2)").alias(name) for name in sums])


def charge_per_case(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines, hours and amounts per case and currency."""
    lines = _lines(posting_run(spark, sf_dir))
    return lines.groupBy("case_id", "currency_id").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum("b_l_quantity", "decimal(18,2)").alias("chargeable_hours"),
        _sum("b_l_org_quantity", "decimal(18,2)").alias("worked_hours"),
        _sum("b_l_amount", "decimal(24,2)").alias("net"),
        _sum("b_l_org_amount", "decimal(24,2)").alias("gross"))


def billing_by_client_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Net billed and discounts per paying client, currency and activity month."""
    run = posting_run(spark, sf_dir)
    lines = _lines(run).withColumn("month", F.trunc(F.to_date("external_invoice_date"), "month"))
    return totals_by_client(lines, _payer(run), ("currency_id", "month"),
                            {"net": "b_l_amount", "discount": "discount_amount"})


def fee_earner_hours_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups, hours and net per fee earner (upper-cased login) and month."""
    lines = _lines(posting_run(spark, sf_dir))
    month = F.trunc(F.to_date("external_invoice_date"), "month")
    return (lines.groupBy(F.upper("registered_by").alias("login"), month.alias("month"))
            .agg(F.count_distinct("group_id").alias("groups"),
                 _sum("b_l_org_quantity", "decimal(18,2)").alias("worked_hours"),
                 _sum("b_l_quantity", "decimal(18,2)").alias("chargeable_hours"),
                 _sum("b_l_amount", "decimal(24,2)").alias("net")))


def posting_outcome_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups per UTC day of first arrival, status and reason."""
    run = posting_run(spark, sf_dir)
    # The UTC calendar day, whatever the session's time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("first_posted_at") / 86400).cast("int"))
    days = run.checked.select("group_id", utc_day.alias("day"))
    return (run.outcomes.join(days, "group_id")
            .groupBy("day", "status", "reason").agg(F.count(F.lit(1)).alias("groups")))


def late_time_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups posted more than 14 days after their first activity, with outcome and net billed."""
    run = posting_run(spark, sf_dir)
    lag = F.unix_micros("first_posted_at") - F.unix_micros("activity_start")
    late = (run.checked.where(F.col("activity_start").isNotNull())
            .select("group_id", "activity_start", "first_posted_at", lag.alias("_lag"))
            .where(F.col("_lag") > LATE_AFTER_DAYS * DAY_MICROS))
    net = _lines(run).groupBy("group_id").agg(F.sum("b_l_amount").alias("_net"))
    return (late.join(run.outcomes.select("group_id", "status", "reason"), "group_id")
            .join(net, "group_id", "left")
            .select("group_id", "activity_start", "first_posted_at",
                    F.floor(F.col("_lag") / DAY_MICROS).cast("int").alias("lag_days"), "status", "reason",
                    F.coalesce("_net", F.lit(0)).cast("decimal(24,2)").alias("net")))


def rate_level_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines and net per rate level and work code."""
    lines = _lines(posting_run(spark, sf_dir))
    return lines.groupBy(F.col("rate_level").cast("int").alias("rate_level"), "work_code_id").agg(
        F.count(F.lit(1)).alias("lines"), _sum("b_l_amount", "decimal(24,2)").alias("net"))


def transient_retry_queue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups that failed for reasons that may clear up, with their failing tag and delivery count, kept as a table."""
    run = posting_run(spark, sf_dir)
    failed = run.outcomes.where(F.col("status") == TRANSIENT).select("group_id", "reason")
    queue = (failed.join(run.failures.select("group_id", F.col("failing_tag_pos").cast("int")), "group_id", "left")
            .join(run.checked.select("group_id", "copies"), "group_id")
            .select("group_id", "reason", "failing_tag_pos", "copies"))
    return Stash(spark, "retry-queue")(queue, "queue")


def unbilled_time_by_reason(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups and worked hours that were not billed, by reason and fee earner."""
    run = posting_run(spark, sf_dir)
    failed = run.outcomes.where(F.col("status") != "SUCCESS").select("group_id", "reason")
    return (failed.join(run.checked.select("group_id", "login", "worked_hours"), "group_id")
            .groupBy("reason", "login")
            .agg(F.count(F.lit(1)).alias("groups"), _sum("worked_hours", "decimal(18,2)").alias("worked_hours")))


def currency_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines and net per currency and where the currency came from (the rate or the case)."""
    lines = _lines(posting_run(spark, sf_dir))
    source = F.when(F.col("rate_currency").isNotNull(), F.lit("rate")).otherwise(F.lit("case"))
    return lines.groupBy("currency_id", source.alias("source")).agg(
        F.count(F.lit(1)).alias("lines"), _sum("b_l_amount", "decimal(24,2)").alias("net"))


def discount_impact_by_client(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per paying client and currency: lines with a discount or markup and what it changed."""
    run = posting_run(spark, sf_dir)
    return totals_by_client(_lines(run).where(F.col("discount_amount") != 0), _payer(run), ("currency_id",),
                            {"gross": "b_l_org_amount", "net": "b_l_amount", "adjustment": "discount_amount"})
