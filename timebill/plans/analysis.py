"""Jobs that look at posted and unbilled time: cases named in texts, and the effect of announced prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timebill.operators import intake as I
from timebill.operators import ledger as L
from timebill.operators import rates as R
from timebill.plans.posting import PostingRun, posting_run

#: A word is a longest run of letters and digits of any script.
WORD = r"[\p{L}\p{Nd}]+"
#: The day on which all price changes announced so far are in force.
ANNOUNCED = dt.datetime(2026, 8, 1)
#: Lines of two ledgers belong together when they agree in these.
LINE_MATCH = ["case_id", "work_code_id", "deb_handlagg", "external_invoice_date", "currency_id"]


def _words(text: Column) -> Column:
    """The different words of a text, in lower case; none for NULL."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0)))


def cases_named(groups: DataFrame, cases: DataFrame) -> DataFrame:
    """The cases whose number is a word of a group's description, of a time row's description, or of a tag name.

    One row per group and case: ``secs`` of the time rows that name it, and whether the description or a tag does.

    Every different word of a text becomes a row, and only those as long as some case number pass on to the join with
    the case numbers. There, Spark's adaptive joins split words that are very common. Only hits are grouped afterwards.
    """
    secs, no = F.lit(0).cast("bigint"), F.lit(False)
    said = F.transform(_words(F.col("description")), lambda w: F.struct(w.alias("word"), secs.alias("secs"), F.lit(True).alias("text"), no.alias("tag")))
    tagged = F.flatten(F.transform("tags", lambda t: F.transform(
        _words(t["name"]), lambda w: F.struct(w.alias("word"), secs.alias("secs"), no.alias("text"), F.lit(True).alias("tag")))))
    timed = F.flatten(F.transform("time_rows", lambda r: F.transform(_words(r["description"]), lambda w: F.struct(
        w.alias("word"), F.coalesce(r["duration_secs"], F.lit(0)).cast("bigint").alias("secs"), no.alias("text"), no.alias("tag")))))
    keys = I.case_keys(cases)
    # A handful of numbers: the lengths that case numbers have.
    lengths = [r[0] for r in keys.select(F.length("_case_key")).distinct().collect() if r[0]]
    words = (groups.select("group_id", F.explode(F.concat(said, tagged, timed)).alias("w")).select("group_id", "w.*")
             .where(F.length("word").isin(lengths)))
    return (words.join(keys, F.col("word") == F.col("_case_key")).groupBy("group_id", "case_id")
            .agg(F.sum("secs").alias("secs"), F.bool_or("text").alias("in_narrative"), F.bool_or("tag").alias("in_tag")))


def untagged_time_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cases that unbilled time names: groups without a tag on the case folder path, or with tags that match no case.

    Their time can be tagged and posted again. Only these groups' messages are shuffled.
    """
    run = posting_run(spark, sf_dir)
    unknown = run.requests.where(F.col("case_id").isNull()).select("group_id")
    unbilled = run.checked.where(F.col("reason") == I.NO_TAGS).select("group_id").union(unknown)
    messages = run.t.time_groups.join(unbilled, "group_id", "left_semi")
    return cases_named(I.distinct_groups(messages, ("description", "tags", "time_rows")), run.t.cases)


def price_impact(run: PostingRun, later: dt.datetime) -> DataFrame:
    """Per paying client and currency: lines and net amount of a posting at the run's date and at a later one.

    Messages are taken in and matched to cases once; only prices are looked up twice. A case without a paying client
    counts for client 0. Amounts are never converted.
    """
    payers = R.case_price_lists(run.t.cases, run.t.case_roles, run.t.actors, run.t.price_lists, run.params).select("case_id", "actor_id")

    def totals(side: PostingRun, name: str) -> DataFrame:
        lines = L.budget_lines(side.posted, side.params).groupBy("case_id", "currency_id").agg(
            F.count("*").alias("lines"), F.sum("b_l_amount").alias("net"))
        return lines.select("case_id", "currency_id", *[
            (F.col(column) if name == own else F.lit(0)).cast(kind).alias(f"{column}_{own}")
            for column, kind in (("lines", "bigint"), ("net", "decimal(24,2)")) for own in ("before", "after")])

    both = totals(run, "before").union(totals(run.at(later), "after")).join(payers, "case_id")
    sums = both.groupBy("actor_id", "currency_id").agg(
        *[F.sum(c).cast(kind).alias(c) for c, kind in (("lines_before", "bigint"), ("lines_after", "bigint"),
                                                       ("net_before", "decimal(24,2)"), ("net_after", "decimal(24,2)"))])
    return sums.withColumn("change", (F.col("net_after") - F.col("net_before")).cast("decimal(24,2)"))


def price_change_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the posted time would be charged per client once all announced price changes are in force."""
    return price_impact(posting_run(spark, sf_dir), ANNOUNCED)


def double_booked_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hours for which a fee earner posted more than sixty minutes of work, with the groups and cases that hold it.

    Each time row counts once, however many cases its group was posted to.
    """
    run = posting_run(spark, sf_dir)
    cases = run.posted.groupBy("group_id").agg(F.collect_set("case_id").alias("cases"))
    logins = run.checked.select("group_id", F.upper("login").alias("login"))
    rows = F.arrays_zip(F.col("time_rows.activity_hour").alias("hour"), F.col("time_rows.duration_secs").alias("secs"))
    messages = I.distinct_groups(run.t.time_groups.select("group_id", "posted_at", rows.alias("rows")), ("rows",))
    # Add up each group's own rows first, so a busy hour meets one row for each group.
    booked = (messages.join(cases, "group_id").select("group_id", "cases", F.explode("rows").alias("r"))
              .groupBy("group_id", F.col("r.hour").alias("packed")).agg(F.sum(F.coalesce("r.secs", F.lit(0))).alias("secs"), F.any_value("cases").alias("cases")))
    timed = booked.select("group_id", I.hour_instant(F.col("packed")).alias("hour"), "secs", "cases").where("hour is not null").join(logins, "group_id")
    found = timed.groupBy("login", "hour").agg(F.sum("secs").alias("secs"), F.count("*").alias("groups")).where("secs > 3600")
    held = timed.join(found.select("login", "hour"), ["login", "hour"], "left_semi").select("login", "hour", F.explode("cases").alias("c"))
    return found.join(held.groupBy("login", "hour").agg(F.count_distinct("c").alias("cases")), ["login", "hour"]).select(
        "login", "hour", "secs", "groups", "cases")


def reconcile_ledgers(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Where two ledgers differ, by case, work code, fee earner, activity date and currency.

    Line numbers don't count, since each system numbers lines its own way. A combination is listed if the ledgers don't
    hold the same amounts equally often: lines and net amount of each.
    """
    amounts = expected.select(*LINE_MATCH, "b_l_amount", F.lit(1).alias("e")).unionByName(
        found.select(*LINE_MATCH, "b_l_amount", F.lit(0).alias("e"))).groupBy(*LINE_MATCH, "b_l_amount").agg(
        F.sum("e").alias("e"), F.sum(1 - F.col("e")).alias("f"))
    net = lambda side: F.sum(F.col("b_l_amount") * F.col(side)).cast("decimal(24,2)")
    return (amounts.groupBy(*LINE_MATCH).agg(
        F.sum("e").alias("expected_lines"), F.sum("f").alias("found_lines"), F.coalesce(net("e"), F.lit(0).cast("decimal(24,2)")).alias("expected_net"),
        F.coalesce(net("f"), F.lit(0).cast("decimal(24,2)")).alias("found_net"), F.bool_or(F.col("e") != F.col("f")).alias("differs"))
        .where("differs").drop("differs"))

