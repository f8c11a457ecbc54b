"""Intake: one row per message, its tags, work code, hours and user.

Facts are computed on each delivered message (array functions), so that
only the facts asked for, and no message text, pass through the one
shuffle by ``group_id`` that folds redelivered copies. User and case
lookups are joins against the person and case tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timebill.config import PostingParams
from timebill.functions.money import secs_to_hours, weighted_secs
from timebill.functions.text import is_blank

NARRATIVE_WITH_ROWS = "NARRATIVE_AND_TIME_ROW_ACTIVITY_DESCRIPTIONS"

# Intake checks in the order they are applied; the first that holds decides.
NO_TAGS, NO_ROWS, BAD_WORK_CODE, UNKNOWN_USER, UNKNOWN_CASE = (
    "NO_TAGS", "NO_ROWS", "BAD_WORK_CODE", "UNKNOWN_USER", "UNKNOWN_CASE")

# An external id that splits on '@' into exactly two parts, as Java's split
# does (trailing empty parts dropped).
EMAIL_LIKE = r"^[^@]*@[^@]+@*$"

MESSAGE_COLUMNS = ("posted_at", "description", "total_duration_secs", "narrative_type", "user", "tags", "time_rows")

#: The facts that a posting run needs of each group. Hours follow from seconds, so they aren't shuffled (``with_hours``).
POSTING_FACTS = ("rtags", "row_count", "work_code", "codes_seen", "external_id", "user_email", "worked_secs", "chargeable_secs",
                 "activity_start", "activity_date")


def distinct_groups(time_groups: DataFrame, columns: tuple[str, ...] = MESSAGE_COLUMNS) -> DataFrame:
    """One row per ``group_id``: ``columns`` of its earliest copy, ``first_posted_at`` and ``copies``."""
    return (
        time_groups.groupBy("group_id")
        .agg(
            F.min("posted_at").alias("first_posted_at"),
            F.count(F.lit(1)).cast("int").alias("copies"),
            F.min_by(F.struct(*columns), "posted_at").alias("_g"),
        )
        .select("group_id", "first_posted_at", "copies", "_g.*")
    )


def dedupe_redeliveries(time_groups: DataFrame) -> DataFrame:
    return time_groups.groupBy("group_id").agg(
        F.min("posted_at").alias("first_posted_at"), F.count(F.lit(1)).cast("int").alias("copies"))


def _relevant(tags: Column, params: PostingParams) -> Column:
    """Tags on the case folder path, with their position in the original array."""
    indexed = F.transform(tags, lambda t, i: F.struct(i.alias("tag_pos"), t["name"].alias("name"),
                                                        t["path"].alias("path")))
    return F.filter(indexed, lambda t: t["path"].isin(*params.tag_paths))


def _group_work_code(codes: Column) -> Column:
    """The rows' single code; NULL counts as a value, so mixed or missing codes give NULL."""
    codes = F.array_distinct(codes)
    only = F.get(codes, 0)
    return F.when((F.size(codes) == 1) & only.isNotNull() & (only != ""), only)


def _codes_seen(codes: Column) -> Column:
    """The different codes as text, where a missing one is ``null`` and an empty one shows as nothing."""
    return F.array_join(F.array_sort(F.array_distinct(codes)), ", ", "null")


def _utc_hour(hour: Column) -> tuple[Column, ...]:
    """Split a packed ``yyyyMMddHH`` int into year, month, day and hour."""
    return (F.floor(hour / 1000000), F.floor(hour / 10000) % 100, F.floor(hour / 100) % 100, hour % 100)


def hour_instant(hour: Column) -> Column:
    """The instant that a packed UTC hour names; NULL if it names none."""
    y, mo, d, h = _utc_hour(hour)
    return F.when(hour >= 0, F.try_make_timestamp(y, mo, d, h, F.lit(0), F.lit(0), F.lit("UTC")))


def _hour_local(hour: Column) -> Column:
    y, mo, d, h = _utc_hour(hour)
    return F.when(hour >= 0, F.try_make_timestamp_ntz(y, mo, d, h, F.lit(0), F.lit(0)))


def group_facts(groups: DataFrame, params: PostingParams) -> DataFrame:
    """Values of the intake checks and hours, for each message on its own.

    Single fields of the time rows are named as paths, so that a scan reads these fields alone.
    """
    hours = F.col("time_rows.activity_hour")
    worked = F.aggregate("time_rows.duration_secs", F.lit(0).cast("bigint"),
                         lambda acc, secs: acc + F.coalesce(secs, F.lit(0)).cast("bigint"))
    weighting = F.col("user.experience_weighting_percent")
    start_utc = F.array_min(F.transform(hours, _hour_local))
    out = (
        groups
        .withColumn("rtags", _relevant(F.col("tags"), params))
        .withColumn("work_code", _group_work_code(F.col("time_rows.activity_type_code")))
        .withColumn("codes_seen", F.when(F.col("work_code").isNull(), _codes_seen(F.col("time_rows.activity_type_code"))))
        .withColumn("row_count", F.size(hours))
        .withColumn("worked_secs", worked)
        .withColumn("weighting", weighting)
        .withColumn("external_id", F.col("user.external_id"))
        # An email only counts where the external id is blank.
        .withColumn("user_email", F.when(is_blank(F.col("external_id")), F.col("user.email")))
    )
    zero = F.col("work_code").isin(*params.zero_charge_codes) if params.zero_charge_codes else F.lit(False)
    out = (
        out.withColumn("is_zero_charge", F.coalesce(zero, F.lit(False)))
        .withColumn("total_secs", F.when(F.col("is_zero_charge"), F.lit(0))
                    .otherwise(F.col("total_duration_secs")))
        .withColumn("edited", F.col("total_secs") != F.col("worked_secs"))
        .withColumn("chargeable_secs", F.when(F.col("edited"), F.col("total_secs").cast("bigint"))
                    .otherwise(weighted_secs(F.col("total_secs"), weighting)))
        .withColumn("activity_start_utc", start_utc)
        .withColumn("activity_start", F.array_min(F.transform(hours, hour_instant)))
        .withColumn("activity_date", F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(params.zone),
                                                                  F.col("activity_start_utc"))))
    )
    return with_hours(out)


def with_hours(facts: DataFrame) -> DataFrame:
    """Add ``worked_hours`` and ``chargeable_hours`` to facts that hold their seconds."""
    return facts.withColumns({f"{name}_hours": secs_to_hours(F.col(f"{name}_secs")) for name in ("worked", "chargeable")})


def relevant_tags(facts: DataFrame) -> DataFrame:
    return facts.select("group_id", F.explode("rtags").alias("t")).select(
        "group_id", F.col("t.tag_pos").cast("int").alias("tag_pos"), "t.name", "t.path")


def group_work_code(facts: DataFrame) -> DataFrame:
    return facts.select("group_id", "work_code")


def zero_charge(facts: DataFrame) -> DataFrame:
    return facts.select("group_id", F.col("total_secs").cast("int").alias("total_secs"), "is_zero_charge")


def worked_hours(facts: DataFrame) -> DataFrame:
    return facts.select(
        "group_id", "worked_secs", "worked_hours",
        secs_to_hours(weighted_secs(F.col("worked_secs"), F.col("weighting"))).alias("weighted_hours"))


def duration_edited(facts: DataFrame) -> DataFrame:
    raw = F.col("total_duration_secs").cast("bigint")
    return facts.select("group_id", (raw != F.col("worked_secs")).alias("edited"),
                        (raw - F.col("worked_secs")).alias("diff_secs"))


def chargeable_hours(facts: DataFrame) -> DataFrame:
    return facts.select("group_id", "worked_hours", "chargeable_hours", "edited")


def activity_start_date(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("activity_start").isNotNull()).select("group_id", "activity_start", "activity_date")


# ---------------------------------------------------------------- users

def login_by_email(persons: DataFrame) -> DataFrame:
    """The least login per lower-cased email (white space kept)."""
    return (persons.where(F.col("email").isNotNull())
            .groupBy(F.lower("email").alias("email_key"))
            .agg(F.min("login_id").alias("login_id")))


def with_login(facts: DataFrame, persons: DataFrame) -> DataFrame:
    """Add ``login``: the external id as typed when it is a login, else the login of an email."""
    logins = persons.select(F.lower("login_id").alias("_login_key")).distinct()
    emails = login_by_email(persons).withColumnRenamed("login_id", "_email_login")
    e = F.col("external_id")
    blank = is_blank(e)
    keyed = facts.withColumn("_login_key", F.when(~blank, F.lower(e)))
    keyed = keyed.join(logins.withColumn("_is_login", F.lit(True)), "_login_key", "left")
    email_key = (F.when(blank, F.lower("user_email"))
                 .when(F.col("_is_login").isNull() & e.rlike(EMAIL_LIKE), F.lower(e)))
    keyed = keyed.withColumn("email_key", email_key).join(emails, "email_key", "left")
    login = F.when(F.col("_is_login"), e).otherwise(F.col("_email_login"))
    return keyed.withColumn("login", login).drop("_login_key", "_is_login", "email_key", "_email_login")


def resolve_user(users: DataFrame) -> DataFrame:
    return users.select("group_id", "login")


def with_intake_reason(users: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed intake check, NULL when all pass."""
    reason = (F.when(F.size("rtags") == 0, F.lit(NO_TAGS))
              .when(F.col("row_count") == 0, F.lit(NO_ROWS))
              .when(F.col("work_code").isNull(), F.lit(BAD_WORK_CODE))
              .when(F.col("login").isNull(), F.lit(UNKNOWN_USER)))
    return users.withColumn("reason", reason)


def validate_groups(checked: DataFrame) -> DataFrame:
    return checked.select("group_id", "reason")


# ---------------------------------------------------------------- cases

def case_keys(cases: DataFrame) -> DataFrame:
    """Case numbers folded to lower case; the least id wins a clash."""
    return cases.groupBy(F.lower("case_number").alias("_case_key")).agg(F.min("case_id").alias("case_id"))


def posting_requests(checked: DataFrame, cases: DataFrame, *facts: str) -> DataFrame:
    """One request per relevant tag of a group that passed the intake checks, with the group's ``facts``.

    ``tag_count`` is the number of the group's requests.
    """
    kept = ("work_code", "login", "tag_count", *facts)
    tags = (checked.where(F.col("reason").isNull()).withColumn("tag_count", F.size("rtags"))
            .select("group_id", *kept, F.explode("rtags").alias("t"))
            .select("group_id", F.col("t.tag_pos").cast("int").alias("tag_pos"), F.col("t.name").alias("name"),
                    *kept, F.lower("t.name").alias("_case_key")))
    return (tags.join(case_keys(cases), "_case_key", "left")
            .select("group_id", "tag_pos", "name", "case_id", *kept))


def unknown_tag_report(requests: DataFrame) -> DataFrame:
    """Per group, the tag names that match no case, in tag order."""
    unknown = requests.where(F.col("case_id").isNull())
    return (unknown.groupBy("group_id")
            .agg(F.sort_array(F.collect_list(F.struct("tag_pos", "name"))).alias("_u"))
            .select("group_id", F.array_join(F.transform("_u", lambda u: u["name"]), ", ").alias("names"),
                    F.size("_u").alias("unknown_count")))


def tag_delete(requests: DataFrame) -> DataFrame:
    """Distinct tag names that groups used but that match no case."""
    return requests.where(F.col("case_id").isNull()).select("name").distinct()


def of_sound_groups(requests: DataFrame, sound: Column) -> DataFrame:
    """Requests of groups in which every request is ``sound``.

    The only request of a group speaks for itself, so just groups with several requests are shuffled to meet the others.
    """
    alone = F.col("tag_count") == 1
    several = requests.where(~alone)
    failed = several.where(~sound).select("group_id").distinct()
    return requests.where(alone & sound).unionByName(several.join(failed, "group_id", "left_anti"))


def complete_requests(requests: DataFrame) -> DataFrame:
    """Requests of groups in which every tag matched a case."""
    return of_sound_groups(requests, F.col("case_id").isNotNull())


def rate_requests(requests: DataFrame) -> DataFrame:
    """Distinct (case, work code, login) triples that need a rate."""
    return complete_requests(requests).select("case_id", "work_code", "login").distinct()
