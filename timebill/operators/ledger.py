"""Ledger rows: budget lines, time registrations and the budget header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timebill.config import PostingParams
from timebill.functions.positions import numbered_within
from timebill.operators.rates import as_of_col


#: What the ledgers and reports need of a priced request.
LINE_FACTS = ("group_id", "tag_pos", "first_posted_at", "case_id", "work_code", "login", "chargeable_hours", "worked_hours",
              "activity_date", "rate", "rate_level", "rate_currency", "currency_id", "gross", "net", "_discount_amount",
              "_discount_pct", "_effective_rate")


#: Digits of a charge's values in the ledger, in all and after the point.
CHARGE_DIGITS = {"net": (14, 2), "_discount_amount": (14, 2), "_discount_pct": (10, 6), "_effective_rate": (14, 2)}


def arrival_order():
    """Arrival order of postings: first delivery time, then group id, then tag position."""
    return [F.col("first_posted_at").asc(), F.col("group_id").asc(), F.col("tag_pos").asc()]


def budget_line_sequence(posted: DataFrame, existing_lines: DataFrame | None = None) -> DataFrame:
    """Number posted requests per case in arrival order, after the ledger's current maximum.

    The numbering is split by hour of arrival so a case that receives a
    large share of all postings is not sorted in a single task.
    """
    seq = numbered_within(posted, "case_id", arrival_order(), F.date_trunc("hour", "first_posted_at"), out="_n")
    if existing_lines is None:
        return seq.withColumn("b_l_seq_number", F.col("_n")).drop("_n")
    top = existing_lines.groupBy("case_id").agg(F.max("b_l_seq_number").alias("_max"))
    return (seq.join(top, "case_id", "left")
            .withColumn("b_l_seq_number", (F.coalesce("_max", F.lit(0)) + F.col("_n")).cast("int"))
            .drop("_n", "_max"))


def _money(col: str, dtype: str = "decimal(14,2)"):
    return F.round(F.col(col), 2).try_cast(dtype)


def budget_lines(lines: DataFrame, params: PostingParams, keep: tuple[str, ...] = (),
                 comment: str | None = None) -> DataFrame:
    """The 27 budget-line columns from priced, numbered requests, plus the ``keep`` columns.

    ``comment`` names the column with the invoice text. Reports on amounts do without it.
    """
    as_of = as_of_col(params)
    level2 = F.col("rate_level") == 2
    effective = _money("_effective_rate")
    return lines.select(
        F.col("b_l_seq_number").cast("int"),
        F.col("work_code").alias("work_code_id"),
        "case_id",
        F.col("chargeable_hours").cast("decimal(8,2)").alias("b_l_quantity"),
        F.col("worked_hours").cast("decimal(8,2)").alias("b_l_org_quantity"),
        effective.alias("b_l_unit_price"),
        effective.alias("b_l_org_unit_price"),
        _money("rate").alias("b_l_unit_price_no_discount"),
        F.col("login").alias("deb_handlagg"),
        _money("net").alias("b_l_amount"),
        _money("gross").alias("b_l_org_amount"),
        F.lit(1).alias("show_time_comment"),
        F.col("login").alias("registered_by"),
        as_of.alias("earliest_inv_date"),
        (F.col(comment) if comment else F.lit(None).cast("string")).alias("b_l_comment"),
        as_of.alias("recorded_date"),
        F.col("_discount_pct").try_cast("decimal(10,6)").alias("discount_prec"),
        _money("_discount_amount").alias("discount_amount"),
        "currency_id",
        F.lit(1).cast("decimal(10,6)").alias("exchange_rate"),
        F.lit("TT").alias("indicator"),
        F.when(level2, effective).alias("p_l_org_unit_price"),
        F.when(level2, _money("rate")).alias("p_l_org_unit_price_no_discount"),
        F.when(level2, _money("net")).alias("p_l_org_amount"),
        F.when(level2, F.col("currency_id")).alias("p_l_org_currency_id"),
        F.col("activity_date").cast("timestamp_ntz").alias("external_invoice_date"),
        F.lit(params.charge_type_id).cast("int").alias("chargeing_type_id"),
        *keep,
    )


def time_registrations(lines: DataFrame, params: PostingParams) -> DataFrame:
    """One time record per budget line, sharing its sequence number, code and case."""
    as_of = as_of_col(params)
    return lines.select(
        F.col("b_l_seq_number").cast("int"),
        F.col("work_code").alias("work_code_id"),
        "case_id",
        as_of.alias("registration_date_time"),
        F.col("login").alias("login_id"),
        F.col("activity_date").cast("timestamp_ntz").alias("calendar_date"),
        F.col("worked_hours").cast("decimal(8,2)").alias("worked_time"),
        F.col("chargeable_hours").cast("decimal(8,2)").alias("debited_time"),
        F.lit(None).cast("string").alias("time_transferred"),
        F.lit(None).cast("int").alias("number_of_words"),
        F.lit(0).cast("decimal(10,2)").alias("worked_amount"),
        F.col("case_id").alias("b_l_case_id"),
        F.col("registration_narrative").alias("time_comment_invoice"),
        F.col("registration_narrative").alias("time_comment"),
        F.lit(None).cast("timestamp_ntz").alias("time_reg_booked_date"),
        as_of.alias("earliest_invoice_date"),
    )


def registrations_of_lines(budget_lines: DataFrame, params: PostingParams) -> DataFrame:
    """The time records of written budget lines, with the same text."""
    facts = {"b_l_seq_number": "b_l_seq_number", "work_code_id": "work_code", "case_id": "case_id", "deb_handlagg": "login",
             "external_invoice_date": "activity_date", "b_l_org_quantity": "worked_hours", "b_l_quantity": "chargeable_hours",
             "b_l_comment": "registration_narrative"}
    return time_registrations(budget_lines.select(*[F.col(name).alias(fact) for name, fact in facts.items()]), params)


def budget_header_upsert(prior: DataFrame, posted_lines: DataFrame, params: PostingParams) -> DataFrame:
    """Posted cases get ``as_of`` as their edit date, even over a later one; others keep theirs."""
    posted = posted_lines.select("case_id").distinct().withColumn("_new", as_of_col(params))
    old = prior.select("case_id", F.col("budget_edit_date").alias("_old"))
    return (old.join(posted, "case_id", "full_outer")
            .select("case_id", F.coalesce("_new", "_old").alias("budget_edit_date")))
