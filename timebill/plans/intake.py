"""Intake jobs over a folder of billing tables: one function per output.

Each function takes a session and the folder holding the tables and
returns a lazy DataFrame. Each names the facts of
``timebill.operators.intake`` that it needs. They are computed on the
delivered messages, and one shuffle by ``group_id``, which folds
redelivered copies, carries them alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timebill.config import PostingParams
from timebill.operators import intake as I
from timebill.operators import narratives as N
from timebill.session import Stash
from timebill.sources.tables import read_table

PARAMS = PostingParams()


def _facts(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    """One row per group with the named facts."""
    return I.distinct_groups(I.group_facts(read_table(spark, sf_dir, "time_groups"), PARAMS), columns)


def _messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per group with its whole message, for jobs that return text."""
    return I.group_facts(I.distinct_groups(read_table(spark, sf_dir, "time_groups")), PARAMS)


def _checked(spark: SparkSession, sf_dir: str) -> DataFrame:
    facts = _facts(spark, sf_dir, "rtags", "row_count", "work_code", "external_id", "user_email")
    return I.with_intake_reason(I.with_login(facts, read_table(spark, sf_dir, "persons")))


def dedupe_redeliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per message id: first arrival and number of deliveries."""
    return I.dedupe_redeliveries(read_table(spark, sf_dir, "time_groups"))


def relevant_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tags of each group on the case folder path, with their position."""
    return I.relevant_tags(_facts(spark, sf_dir, "rtags"))


def group_work_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    return I.group_work_code(_facts(spark, sf_dir, "work_code"))


def zero_charge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Billed total per group after zero-charge work codes."""
    return I.zero_charge(_facts(spark, sf_dir, "total_secs", "is_zero_charge"))


def worked_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row seconds summed into hours, plain and experience-weighted."""
    return I.worked_hours(_facts(spark, sf_dir, "worked_secs", "worked_hours", "weighting"))


def duration_edited(spark: SparkSession, sf_dir: str) -> DataFrame:
    return I.duration_edited(_facts(spark, sf_dir, "total_duration_secs", "worked_secs"))


def chargeable_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    return I.chargeable_hours(_facts(spark, sf_dir, "worked_hours", "chargeable_hours", "edited"))


def activity_start_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    return I.activity_start_date(_facts(spark, sf_dir, "activity_start", "activity_date"))


def login_by_email(spark: SparkSession, sf_dir: str) -> DataFrame:
    return I.login_by_email(read_table(spark, sf_dir, "persons"))


def resolve_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    return I.resolve_user(_checked(spark, sf_dir))


def validate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    return I.validate_groups(_checked(spark, sf_dir))


def _requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return I.posting_requests(_checked(spark, sf_dir), read_table(spark, sf_dir, "cases"))


def posting_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _requests(spark, sf_dir).drop("tag_count")


def unknown_tag_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return I.unknown_tag_report(posting_requests(spark, sf_dir))


def tag_delete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct tag names used by valid groups that match no case, published as the delete feed."""
    return Stash(spark, "tag-deletes")(I.tag_delete(posting_requests(spark, sf_dir)), "feed")


def rate_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return I.rate_requests(_requests(spark, sf_dir))


def activity_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return N.activity_lines(_messages(spark, sf_dir))


def charge_narrative(spark: SparkSession, sf_dir: str) -> DataFrame:
    return N.charge_narrative(_messages(spark, sf_dir))


def registration_narrative(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The registration comment with the worked and chargeable time summary."""
    return N.registration_narrative(_messages(spark, sf_dir), summary=True)


def schema_conformance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Required tables and columns missing from the folder (empty when all are there)."""
    from timebill.sources.conformance import schema_conformance as check
    from timebill.sources.schemas import TABLES
    tables = {name: spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet") for name in TABLES}
    return check(spark, tables)
