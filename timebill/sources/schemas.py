"""Declared schemas of the billing inputs.

Every reader applies these, so a file whose types drift fails at the
scan instead of deep inside a join.
"""

from pyspark.sql import types as T

S, I, L = T.StringType(), T.IntegerType(), T.LongType()


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


def _struct(*fields):
    return T.StructType([_f(n, t) for n, t in fields])


USER = _struct(("external_id", S), ("email", S), ("experience_weighting_percent", I))
TAG = _struct(("name", S), ("path", S))
TIME_ROW = _struct(
    ("activity", S), ("description", S), ("activity_hour", I), ("first_observed_in_hour", I),
    ("timezone_offset_min", I), ("duration_secs", I), ("activity_type_code", S),
)

TIME_GROUPS = T.StructType([
    _f("group_id", S), _f("posted_at", T.TimestampType()), _f("description", S),
    _f("total_duration_secs", I), _f("narrative_type", S), _f("user", USER),
    _f("tags", T.ArrayType(TAG)), _f("time_rows", T.ArrayType(TIME_ROW)),
])

CASES = _struct(
    ("case_id", L), ("case_number", S), ("case_catch_word", S), ("state_id", S),
    ("application_type_id", I), ("service_level_id", I), ("case_type_id", I),
)

CASE_ROLES = _struct(("case_id", L), ("actor_id", L), ("role_type_id", I), ("case_role_sequence", I))

ACTORS = _struct(("name_id", L), ("display_name", S), ("price_list_id", I), ("currency_id", S), ("entity_id", L))

PERSON_RATE = _struct(
    ("rate_id", L), ("work_code_id", S), ("hourly_rate", T.DecimalType(10, 2)), ("name_id", L),
    ("role_type_id", I), ("currency", S),
)
PERSONS = T.StructType([
    _f("login_id", S), _f("email", S), _f("hourly_rate", T.FloatType()), _f("rates", T.ArrayType(PERSON_RATE)),
])

PRICE_ENTRIES = _struct(
    ("category_id", I), ("status_id", I), ("work_code_id", S), ("price_change_date", T.TimestampNTZType()),
    ("actor_id", L), ("price", T.DecimalType(15, 2)), ("price_chargeable", I), ("price_list_id", I),
    ("price_large_entity_flag", I), ("currency_id", S), ("designated_state_id", S),
    ("validate_from_diary", I), ("login_id", S),
)

TIER = _struct(("amount", T.DecimalType(14, 2)), ("formula", S))
DISCOUNT_RULES = T.StructType([
    _f("discount_id", L), _f("actor_id", L), _f("case_type_id", I), _f("state_id", S),
    _f("application_type_id", I), _f("work_code_type", S), _f("work_code_id", S), _f("discount_type", I),
    _f("tiers", T.ArrayType(TIER)),
])

LABEL = _struct(("language", S), ("text", S))
WORK_CODES = T.StructType([
    _f("work_code_id", S), _f("work_code_type", S), _f("default_amount", T.DecimalType(10, 2)),
    _f("replace_amount", I), _f("is_active", I), _f("labels", T.ArrayType(LABEL)),
])

DEFAULT_STATE = _struct(("state_id", S), ("def_state_id", S))
CASE_TYPES = T.StructType([
    _f("case_type_id", I), _f("case_master_id", I), _f("type_label", S),
    _f("default_states", T.ArrayType(DEFAULT_STATE)),
])

CATEGORIES = _struct(
    ("case_category_id", I), ("case_type_id", I), ("case_master_id", I), ("state_id", S),
    ("application_type_id", I), ("service_level_id", I), ("case_category_level", I),
)

PRICE_LISTS = _struct(("price_list_id", I), ("list_label", S), ("is_default", I))

CURRENCIES = _struct(("currency_id", S), ("is_default", I))

# Every input table of the billing jobs, by name.
TABLES = {
    "time_groups": TIME_GROUPS,
    "cases": CASES,
    "case_roles": CASE_ROLES,
    "actors": ACTORS,
    "persons": PERSONS,
    "price_entries": PRICE_ENTRIES,
    "discount_rules": DISCOUNT_RULES,
    "work_codes": WORK_CODES,
    "case_types": CASE_TYPES,
    "categories": CATEGORIES,
    "price_lists": PRICE_LISTS,
    "currencies": CURRENCIES,
}

# Tables whose size is fixed by the domain (code lists, not activity), so
# broadcasting them is safe at any data volume.
FIXED_SIZE_TABLES = ("work_codes", "case_types", "categories", "price_lists", "currencies")
