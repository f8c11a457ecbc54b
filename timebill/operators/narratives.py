"""Invoice narratives, built per group with array functions.

The charge comment is the description, then (when the group asks for it)
one block per local hour of day, sorted, each listing its time rows in
input order. The registration comment may add a worked and chargeable
time summary. Both are trimmed as Java's ``String.trim`` does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timebill.functions.text import duration_text, java_trim
from timebill.operators.intake import NARRATIVE_WITH_ROWS

NO_TITLE = "No window title available"
EMPTY_TITLE = "@_empty_@"


def _local_hour(r: Column) -> Column:
    """Hour of day of the row: UTC hour plus first-observed minute plus the row's own offset."""
    minutes = ((r["activity_hour"] % 100) * 60 + F.coalesce(r["first_observed_in_hour"], F.lit(0))
               + F.coalesce(r["timezone_offset_min"], F.lit(0)))
    return F.lpad(F.pmod(F.floor(minutes / 60), F.lit(24)).cast("string"), 2, "0")


def _app_of(activity: Column) -> Column:
    wrapped = activity.startswith("@_") & activity.endswith("_@")
    return F.when(wrapped, F.substring(activity, F.lit(3), F.length(activity) - 4)).otherwise(activity)


def _title(desc: Column) -> Column:
    return F.when(desc.isNull() | (desc == EMPTY_TITLE), F.lit(NO_TITLE)).otherwise(desc)


def _line_parts(r: Column) -> Column:
    duration = duration_text(r["duration_secs"])
    app = _app_of(r["activity"])
    title = _title(r["description"])
    line = F.concat(F.lit("- "), duration, F.lit(" - "), app, F.lit(" - "), title)
    return F.struct(_local_hour(r).alias("local_hour"), duration.alias("duration"), app.alias("app"),
                    title.alias("title"), line.alias("line"))


def with_lines(groups: DataFrame) -> DataFrame:
    """Add ``lines``: one struct per time row with its hour, duration, app, title and line."""
    return groups.withColumn("lines", F.transform("time_rows", _line_parts))


def activity_lines(groups: DataFrame) -> DataFrame:
    return (with_lines(groups)
            .select("group_id", F.posexplode("lines").alias("row_pos", "l"))
            .select("group_id", F.col("row_pos").cast("int"), "l.local_hour", "l.duration", "l.app", "l.title",
                    "l.line"))


def _charge_text(description: Column, narrative_type: Column, lines: Column) -> Column:
    """The untrimmed charge comment."""
    head = F.concat(F.when(description.isNotNull() & (description != ""), description).otherwise(F.lit("")),
                    F.lit("\n"))
    hours = F.array_sort(F.array_distinct(F.transform(lines, lambda x: x["local_hour"])))

    def block(h: Column) -> Column:
        rows = F.filter(lines, lambda x: x["local_hour"] == h)
        body = F.array_join(F.transform(rows, lambda x: F.concat(x["line"], F.lit("\n"))), "")
        return F.concat(F.lit("\r\n"), h, F.lit(":00 - "), h, F.lit(":59\n"), body)

    blocks = F.array_join(F.transform(hours, block), "")
    return F.concat(head, F.when(narrative_type == NARRATIVE_WITH_ROWS, blocks).otherwise(F.lit("")))


def _summary(worked_secs: Column, total_secs: Column, weighting: Column) -> Column:
    weighted = F.round(total_secs.cast("decimal(20,0)") * weighting.cast("decimal(10,0)")
                       / F.lit(100).cast("decimal(3,0)"), 0)
    weigh = (worked_secs == total_secs) & (weighting != 100)
    chargeable = F.when(
        F.coalesce(weigh, F.lit(False)),
        F.concat(F.lit("Total Chargeable Time: "), duration_text(weighted),
                 F.lit("\n\r\nThe chargeable time has been weighed based on an experience factor of "),
                 weighting.cast("string"), F.lit("%.")),
    ).otherwise(F.concat(F.lit("Total Chargeable Time: "), duration_text(total_secs)))
    return F.concat(F.lit("\r\nTotal Worked Time: "), duration_text(worked_secs), F.lit("\n"), chargeable)


def with_narratives(groups: DataFrame, summary: bool = False, override: str | None = None,
                    total_col: str = "total_duration_secs") -> DataFrame:
    """Add ``charge_narrative`` and ``registration_narrative``.

    ``total_col`` is the billed total the summary reports; a posting run
    passes the total after zero-charge codes.
    """
    g = with_lines(groups)
    text = _charge_text(F.col("description"), F.col("narrative_type"), F.col("lines"))
    if summary:
        reg = F.concat(text, _summary(F.col("worked_secs"), F.col(total_col), F.col("weighting")))
    else:
        reg = text
    charge, registration = java_trim(text), java_trim(reg)
    if override is not None:
        charge = registration = F.lit(override)
    return g.withColumn("charge_narrative", charge).withColumn("registration_narrative", registration).drop("lines")


def charge_narrative(facts: DataFrame) -> DataFrame:
    return with_narratives(facts).select("group_id", F.col("charge_narrative").alias("narrative"))


def registration_narrative(facts: DataFrame, summary: bool = True, override: str | None = None) -> DataFrame:
    return (with_narratives(facts, summary=summary, override=override)
            .select("group_id", F.col("registration_narrative").alias("narrative")))
