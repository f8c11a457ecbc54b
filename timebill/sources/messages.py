"""Tracker messages that arrive as JSON text: parsed with the declared schema, faulty ones told apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timebill.sources import schemas

NOT_JSON, MISSING_FIELD, BAD_VALUE = "NOT_JSON", "MISSING_FIELD", "BAD_VALUE"
#: Fields that every message must hold.
REQUIRED = ("group_id", "posted_at", "total_duration_secs", "user", "tags", "time_rows")
_UNREAD = "_unread"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``fault`` and ``message`` to messages with a key ``group_id`` and a JSON ``body``.

    The fault is NOT_JSON if the body isn't one complete JSON object, MISSING_FIELD if a required field is absent or
    null, BAD_VALUE if a value doesn't fit its column (text columns take any value as text), and NULL for a sound message.
    Unknown fields, the order of fields and white space don't matter. ``message`` has the columns of time_groups; it is
    NULL if there is a fault.
    """
    # In a list, a body with anything after its object is no JSON or has a second item.
    held = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    whole = F.col("_held").isNotNull() & F.try_variant_get("_held", "$[1]", "variant").isNull() & F.schema_of_variant(
        F.try_variant_get("_held", "$[0]", "variant")).startswith("OBJECT")
    absent = F.lit(False)
    for name in REQUIRED:
        field = F.try_variant_get("_held", f"$[0].{name}", "variant")
        absent = absent | field.isNull() | F.is_variant_null(field)
    schema = T.StructType([*schemas.TIME_GROUPS.fields, T.StructField(_UNREAD, T.StringType())])
    parsed = F.from_json("body", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _UNREAD})
    fault = (F.when(~F.coalesce(whole, F.lit(False)), F.lit(NOT_JSON)).when(absent, F.lit(MISSING_FIELD))
             .when(F.col(f"_parsed.{_UNREAD}").isNotNull(), F.lit(BAD_VALUE)))
    return (messages.select("group_id", "body", held.alias("_held"), parsed.alias("_parsed")).withColumn("fault", fault)
            .select("group_id", "body", "fault", F.when(F.col("fault").isNull(), F.struct(
                F.col("group_id"), *[F.col(f"_parsed.{name}").alias(name) for name in schemas.TIME_GROUPS.fieldNames() if name != "group_id"])).alias("message")))


def faulty_bodies(parsed: DataFrame) -> DataFrame:
    """Parsed messages in which only faulty ones keep their ``body``. A sound one holds its text once, in its columns."""
    return parsed.withColumn("body", F.when(F.col("fault").isNotNull(), F.col("body")))
