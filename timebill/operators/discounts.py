"""Discount and markup choice, and the money of each charge.

Rules of every paying client on a case are scored by specificity; only
the highest score survives (tiers of equal-score rules pool), and the
reached tier with the greatest threshold applies its formula to the
whole gross amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timebill.config import PostingParams
from timebill.functions.formulas import as_decimal, formula_value
from timebill.functions.money import fit, overflows
from timebill.functions.text import is_blank

DISCOUNT, MARKUP = 1, 2


def _norm_int(col: str) -> Column:
    return F.when(F.col(col) > 0, F.col(col))


def discount_priority(rules: DataFrame, *keep: str) -> DataFrame:
    """Normalized rule fields and a specificity score from 0 to 31, with the columns ``keep``.

    Case and application types of 0 or below mean "any". A rule whose
    code type is set to anything but exactly 'T' scores 0.
    """
    ct, at = _norm_int("case_type_id"), _norm_int("application_type_id")
    kind = F.col("work_code_type")
    score = (F.when(ct.isNotNull(), 16).otherwise(0)
             + F.when(~is_blank(F.col("state_id")), 8).otherwise(0)
             + F.when(at.isNotNull(), 4).otherwise(0)
             + F.when(~is_blank(F.col("work_code_id")), 2).otherwise(0)
             + F.when(kind == "T", 1).otherwise(0))
    priority = F.when(kind.isNotNull() & (kind != "T"), 0).otherwise(score)
    return rules.select("discount_id", ct.alias("case_type_id"), at.alias("application_type_id"),
                        priority.cast("int").alias("priority"), *keep)


def _time_rules(rules: DataFrame) -> DataFrame:
    """Rules for time, or for every type of work code."""
    return rules.where(F.col("work_code_type").isNull() | (F.lower("work_code_type") == "t"))


def discount_candidates(pairs: DataFrame, case_roles: DataFrame, rules: DataFrame,
                        params: PostingParams) -> DataFrame:
    """Tiers of every paying client's rules that fit the work code, per (case, code)."""
    payers = (case_roles.where(F.col("role_type_id") == params.paying_role)
              .select("case_id", "actor_id").distinct())
    wanted = pairs.select("case_id", "work_code").distinct().join(payers, "case_id")
    fitting = _time_rules(rules).select(F.col("actor_id").alias("_actor"), "discount_id", "discount_type",
                                        F.col("work_code_id").alias("_rule_code"), "tiers")
    joined = wanted.join(fitting, (F.col("actor_id") == F.col("_actor"))
                         & (F.col("_rule_code").isNull() | (F.col("_rule_code") == F.col("work_code"))))
    return (joined.select("case_id", "work_code", "discount_id", "discount_type",
                          F.posexplode("tiers").alias("tier_pos", "tier"))
            .select("case_id", "work_code", "discount_id", F.col("tier_pos").cast("int"),
                    F.coalesce(F.col("tier.amount"), F.lit(0)).cast("decimal(14,2)").alias("threshold"),
                    F.col("tier.formula").alias("formula"), "discount_type"))


def deciding_discounts(pairs: DataFrame, cases: DataFrame, case_roles: DataFrame, rules: DataFrame,
                       params: PostingParams) -> DataFrame:
    """The discount candidates that can decide a charge: of the best fitting rules, one tier for each threshold.

    ``discount_candidates`` pairs every case of a client with all of the client's rules. Here rules are looked up by
    what they ask for. A client's rules ask for at most 16 combinations of case type, state, application type and work
    code, so a case and code meets at most 16 rows for each paying client, however many rules there are.
    """
    fields = ["case_type_id", "state_id", "application_type_id", "work_code_id"]
    asks = F.struct("actor_id", *fields).alias("asks")
    rules = (discount_priority(_time_rules(rules), "actor_id", "state_id", "work_code_id", "discount_type", "tiers")
             .select("actor_id", asks, "priority", "discount_id", "discount_type", F.posexplode("tiers").alias("tier_pos", "tier")))
    threshold = F.coalesce(F.col("tier.amount"), F.lit(0)).cast("decimal(14,2)").alias("threshold")
    tiers = rules.groupBy("asks", "priority", threshold).agg(
        F.min(F.struct("discount_id", F.col("tier.formula").alias("formula"), "discount_type", "tier_pos")).alias("t"))
    kinds = rules.select("actor_id", *[F.col(f"asks.{name}").isNotNull().alias(f"by_{name}") for name in fields]).distinct()
    payers = case_roles.where(F.col("role_type_id") == params.paying_role).select("case_id", "actor_id").distinct()
    # Clients without rules drop out before their cases meet the work codes.
    ways = payers.join(kinds, "actor_id").join(cases.select("case_id", *fields[:-1]), "case_id")
    looked = pairs.select("case_id", "work_code").distinct().join(ways, "case_id").withColumn("work_code_id", F.col("work_code"))
    for name in fields:
        looked = looked.where(~F.col(f"by_{name}") | F.col(name).isNotNull()).withColumn(name, F.when(F.col(f"by_{name}"), F.col(name)))
    hits = looked.select("case_id", "work_code", asks).join(tiers.select("asks", "priority").distinct(), "asks")
    return top_priority_discounts(hits).join(tiers, ["asks", "priority"]).select(
        "case_id", "work_code", "t.discount_id", F.col("t.tier_pos").cast("int").alias("tier_pos"), "threshold", "t.formula", "t.discount_type")


def discount_case_match(candidates: DataFrame, cases: DataFrame, rules: DataFrame) -> DataFrame:
    """Candidates whose case type, state and application type fit the case or are wildcards."""
    prio = discount_priority(rules).select("discount_id", F.col("case_type_id").alias("_r_type"),
                                           F.col("application_type_id").alias("_r_app"), "priority")
    state = rules.select("discount_id", F.col("state_id").alias("_r_state"))
    case = cases.select("case_id", F.col("case_type_id").alias("_c_type"), F.col("state_id").alias("_c_state"),
                        F.col("application_type_id").alias("_c_app"))
    x = candidates.join(prio, "discount_id").join(state, "discount_id").join(case, "case_id")
    fits = ((F.col("_r_type").isNull() | (F.col("_r_type") == F.col("_c_type")))
            & (F.col("_r_state").isNull() | (F.col("_r_state") == F.col("_c_state")))
            & (F.col("_r_app").isNull() | (F.col("_r_app") == F.col("_c_app"))))
    return x.where(fits).select(*candidates.columns, "priority")


def top_priority_discounts(matched: DataFrame) -> DataFrame:
    """All tiers at the highest priority per (case, code); lower priorities are dropped."""
    w = Window.partitionBy("case_id", "work_code")
    return (matched.withColumn("_top", F.max("priority").over(w))
            .where(F.col("priority") == F.col("_top")).drop("_top"))


def discount_stages(pairs: DataFrame, cases: DataFrame, case_roles: DataFrame, rules: DataFrame,
                    params: PostingParams) -> dict[str, DataFrame]:
    cands = discount_candidates(pairs, case_roles, rules, params)
    matched = discount_case_match(cands, cases, rules)
    deciding = discount_case_match(deciding_discounts(pairs, cases, case_roles, rules, params), cases, rules)
    return {"discount_priority": discount_priority(rules), "discount_candidates": cands,
            "discount_case_match": matched, "top_priority_discounts": top_priority_discounts(matched),
            "deciding_discounts": top_priority_discounts(deciding)}


# ---------------------------------------------------------------- money

def with_gross(requests: DataFrame) -> DataFrame:
    """``gross`` = chargeable hours x rate, exact, for requests with a rate."""
    exact = F.col("chargeable_hours") * F.col("rate")
    return (requests.withColumn("gross", fit(exact, "decimal(16,4)"))
            .withColumn("_gross_overflow", overflows(exact, "decimal(16,4)")))


def tier_ladders(top: DataFrame) -> DataFrame:
    """One array ``tiers`` per (case, code), greatest threshold first."""
    tier = F.struct((-F.col("threshold")).alias("order"), "discount_id", "formula", "discount_type", "threshold")
    return top.groupBy("case_id", "work_code").agg(F.sort_array(F.collect_list(tier)).alias("tiers"))


def with_reached_tier(priced: DataFrame) -> DataFrame:
    """Replace ``tiers`` by ``tier``: the one with the greatest threshold not above the gross amount, or NULL."""
    reached = F.get(F.filter("tiers", lambda t: t["threshold"] <= F.col("gross")), F.lit(0))
    return priced.withColumn("tier", reached).drop("tiers")


def discount_tier(priced: DataFrame, top: DataFrame | None = None) -> DataFrame:
    """Per request, the reached tier with the greatest threshold not above the gross amount.

    Without ``top``, the requests already hold their ``tier``.
    """
    if top is not None:
        priced = with_reached_tier(priced.where(F.col("gross").isNotNull()).join(tier_ladders(top), ["case_id", "work_code"]))
    return priced.where(F.col("tier").isNotNull()).select(
        "group_id", "tag_pos", "gross", "tier.discount_id", "tier.threshold", "tier.formula", "tier.discount_type")


def apply_price_formulas(df: DataFrame, formula: str = "formula", gross: str = "gross") -> DataFrame:
    """Add ``adjustment`` (double) and ``valid`` for each (formula, gross) row."""
    value = formula_value(F.col(formula), F.col(gross))
    return df.withColumn("adjustment", value).withColumn("valid", F.col("adjustment").isNotNull())


def total_charge(priced: DataFrame, tiers: DataFrame | None = None) -> DataFrame:
    """Net charge per request: 0 at a zero rate, else gross less a discount or plus a markup.

    ``tiers`` holds the reached tier of the requests that have one, with their gross amount. Without it, the requests
    already hold their ``tier``, so they needn't be shuffled to meet it.

    Adds ``net`` (unrounded), ``bad_discount`` and ``_adj_overflow``; the
    tier's columns come along for the metrics and the ledger.
    """
    columns = ["discount_id", "formula", "discount_type"]
    if tiers is None:
        held = priced.select("*", *[f"tier.{name}" for name in columns], F.col("tier").isNotNull().alias("_tier")).drop("tier")
        x = apply_price_formulas(held)
    else:
        # Only requests with a tier pass through the formulas, which run in Python.
        t = apply_price_formulas(tiers).select("group_id", "tag_pos", *columns, "adjustment", "valid", F.lit(True).alias("_tier"))
        x = priced.join(t, ["group_id", "tag_pos"], "left")
    adj = as_decimal(F.col("adjustment"))
    x = x.withColumn("_adj", adj)
    has_tier = F.coalesce(F.col("_tier"), F.lit(False))
    zero_rate = F.col("rate") == 0
    kind = F.col("discount_type")
    bad = ~zero_rate & has_tier & (~kind.isin(DISCOUNT, MARKUP) | ~F.col("valid"))
    net = (F.when(zero_rate, F.lit(0).cast("decimal(16,4)"))
           .when(~has_tier, F.col("gross"))
           .when(bad, F.lit(None))
           .when(kind == DISCOUNT, F.col("gross") - F.col("_adj"))
           .when(kind == MARKUP, F.col("gross") + F.col("_adj")))
    adj_overflow = ~zero_rate & has_tier & ~bad & F.col("_adj").isNull()
    return (x.withColumn("bad_discount", F.coalesce(bad, F.lit(False)))
            .withColumn("net", net)
            .withColumn("_adj_overflow", adj_overflow)
            .drop("_adj", "_tier", "adjustment", "valid"))


def charge_metrics(charged: DataFrame) -> DataFrame:
    """Add ``discount_amount``, ``discount_pct`` and ``effective_rate`` (exact, then rounded)."""
    diff = F.col("net") - F.col("gross")
    pct = F.when(F.col("gross") == 0, F.lit(0)).otherwise(
        F.round(F.try_divide(diff, F.col("gross")), 5) * 100)
    eff = F.when(F.col("chargeable_hours") == 0, F.lit(0)).otherwise(
        F.round(F.try_divide(F.col("net"), F.col("chargeable_hours")), 2))
    return (charged.withColumn("_discount_amount", F.round(diff, 2))
            .withColumn("_discount_pct", pct)
            .withColumn("_effective_rate", eff))
