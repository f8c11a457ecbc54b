"""DuckDB statements of query results, by query name, for tests."""

from timebill.plans import intake_sql as I
from timebill.plans import pricing_sql as P
from timebill.plans import sync_sql as S

ORACLE_SQL = {
    "dedupe_redeliveries": I.DEDUPE_REDELIVERIES_SQL,
    "relevant_tags": I.RELEVANT_TAGS_SQL,
    "group_work_code": I.GROUP_WORK_CODE_SQL,
    "duration_edited": I.DURATION_EDITED_SQL,
    "chargeable_hours": I.CHARGEABLE_HOURS_SQL,
    "activity_start_date": I.ACTIVITY_START_DATE_SQL,
    "login_by_email": I.LOGIN_BY_EMAIL_SQL,
    "resolve_user": I.RESOLVE_USER_SQL,
    "validate_groups": I.VALIDATE_GROUPS_SQL,
    "posting_requests": I.POSTING_REQUESTS_SQL,
    "unknown_tag_report": I.UNKNOWN_TAG_REPORT_SQL,
    "tag_delete": I.TAG_DELETE_SQL,
    "rate_requests": I.RATE_REQUESTS_SQL,
    "work_code_rate": P.WORK_CODE_RATE_SQL,
    "case_categories": P.CASE_CATEGORIES_SQL,
    "case_price_lists": P.CASE_PRICE_LISTS_SQL,
    "name_case_roles": P.NAME_CASE_ROLES_SQL,
    "person_default_rate": P.PERSON_DEFAULT_RATE_SQL,
    "case_currency": P.CASE_CURRENCY_SQL,
    "system_currency": P.SYSTEM_CURRENCY_SQL,
    "discount_priority": P.DISCOUNT_PRIORITY_SQL,
    "case_price_view": P.CASE_PRICE_VIEW_SQL,
    "best_category_level": P.BEST_CATEGORY_LEVEL_SQL,
    "price_candidates": P.PRICE_CANDIDATES_SQL,
    "prefer_login_prices": P.PREFER_LOGIN_PRICES_SQL,
    "prefer_actor_prices": P.PREFER_ACTOR_PRICES_SQL,
    "price_list_rate": P.PRICE_LIST_RATE_SQL,
    "person_rate": P.PERSON_RATE_SQL,
    "rate_cascade": P.RATE_CASCADE_SQL,
    "currency_cascade": P.CURRENCY_CASCADE_SQL,
    "discount_candidates": P.DISCOUNT_CANDIDATES_SQL,
    "discount_case_match": P.DISCOUNT_CASE_MATCH_SQL,
    "top_priority_discounts": P.TOP_PRIORITY_DISCOUNTS_SQL,
    "discount_tier": P.DISCOUNT_TIER_SQL,
}
