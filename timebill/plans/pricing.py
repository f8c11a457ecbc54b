"""Pricing jobs: rates, currencies, discounts and money per request.

Rates and discounts are looked up once per distinct (case, work code,
login) request, never per posting. The posting requests themselves are
written once to the shared folder (see ``PostingRun``), so each stage's
plan starts from a small scan instead of re-deriving the requests from
the raw messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timebill.config import PostingParams
from timebill.operators import discounts as D
from timebill.operators import rates as R
from timebill.plans.posting import PostingRun, posting_run
from timebill.sources.tables import load_tables, read_table

PARAMS = PostingParams()


def _stage(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return posting_run(spark, sf_dir).stage(name)


def work_code_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rate level 1: work codes whose fixed amount replaces the hourly rate."""
    return R.work_code_rate(read_table(spark, sf_dir, "work_codes"))


def case_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = load_tables(spark, sf_dir)
    return R.case_categories(t.cases, t.case_types, t.categories)


def case_price_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = load_tables(spark, sf_dir)
    return R.case_price_lists(t.cases, t.case_roles, t.actors, t.price_lists, PARAMS)


def name_case_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = load_tables(spark, sf_dir)
    return R.name_case_roles(t.case_roles, t.actors)


def person_default_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.person_default_rate(read_table(spark, sf_dir, "persons"))


def case_currency(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = load_tables(spark, sf_dir)
    return R.case_currency(t.cases, t.case_roles, t.actors, PARAMS)


def system_currency(spark: SparkSession, sf_dir: str) -> DataFrame:
    return R.system_currency(read_table(spark, sf_dir, "currencies"))


def discount_priority(spark: SparkSession, sf_dir: str) -> DataFrame:
    return D.discount_priority(read_table(spark, sf_dir, "discount_rules"))


def case_price_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stage(spark, sf_dir, "case_price_view")


def best_category_level(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stage(spark, sf_dir, "best_category_level")


def price_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stage(spark, sf_dir, "price_candidates").select(*R.CANDIDATE_COLUMNS)


def prefer_login_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stage(spark, sf_dir, "prefer_login_prices").select(*R.CANDIDATE_COLUMNS)


def prefer_actor_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stage(spark, sf_dir, "prefer_actor_prices").select(*R.CANDIDATE_COLUMNS)


def price_list_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stage(spark, sf_dir, "price_list_rate")


def person_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stage(spark, sf_dir, "person_rate")


def rate_cascade(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stage(spark, sf_dir, "rate_cascade")


def currency_cascade(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stage(spark, sf_dir, "currency_cascade")


def discount_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stage(spark, sf_dir, "discount_candidates")


def discount_case_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stage(spark, sf_dir, "discount_case_match")


def top_priority_discounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stage(spark, sf_dir, "top_priority_discounts")


def discount_tier(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _stage(spark, sf_dir, "discount_tier")


def total_charge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Net charge per request with a rate; ``net`` shown rounded half up to cents."""
    charged = posting_run(spark, sf_dir).charged
    return (charged.where(F.col("rate").isNotNull())
            .select("group_id", "tag_pos", "gross", F.round("net", 2).try_cast("decimal(14,2)").alias("net"),
                    "bad_discount"))


def charge_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Signed discount amount, discount percentage and effective rate per clean charge."""
    charged = posting_run(spark, sf_dir).charged
    return (charged.where(F.col("rate").isNotNull() & ~F.col("bad_discount"))
            .select("group_id", "tag_pos",
                    F.col("_discount_amount").try_cast("decimal(14,2)").alias("discount_amount"),
                    F.col("_discount_pct").try_cast("decimal(10,6)").alias("discount_pct"),
                    F.round("_effective_rate", 2).try_cast("decimal(14,2)").alias("effective_rate")))


def all_or_nothing_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups that reached pricing, with their first failing request in tag order (NULL when clean)."""
    return posting_run(spark, sf_dir).all_or_nothing.select(
        "group_id", F.col("failing_tag_pos").cast("int"), "reason")
