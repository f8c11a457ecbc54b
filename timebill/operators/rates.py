"""Hourly rates and currencies for (case, work code, login) requests.

Rates are found once per distinct request, never per posting, and joined
back. The cascade is: the work code's fixed amount, the case's price
list, the fee earner's special rate, the fee earner's default rate.
Price lists narrow in stages (category level, user, client, date) and
each stage is its own window over the request, with no backtracking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timebill.config import PostingParams
from timebill.functions.money import float_to_money
from timebill.session import lazy

REQUEST = ["case_id", "work_code", "login"]


def as_of_col(params: PostingParams) -> Column:
    return F.lit(params.as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def with_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a global aggregate, which always has exactly one row."""
    return df.crossJoin(F.broadcast(one_row))


# ---------------------------------------------------------------- level 1

def work_code_rate(work_codes: DataFrame) -> DataFrame:
    """Codes whose amount replaces the hourly rate (the amount may be NULL)."""
    return (work_codes.where(F.col("replace_amount") == 1)
            .select("work_code_id", F.col("default_amount").alias("rate")))


# ---------------------------------------------------------------- categories

def _or_null(name: str, dtype: str) -> Column:
    return F.array_distinct(F.array(F.col(name), F.lit(None).cast(dtype)))


def case_categories(cases: DataFrame, case_types: DataFrame, categories: DataFrame) -> DataFrame:
    """Every category a case falls in, by equality or NULL wildcard on each field.

    Each case expands to the few field combinations a category could hold
    (its value or NULL per field; own or default state), so the match is a
    hash join against the small category table rather than an OR predicate.
    """
    types = case_types.select("case_type_id", F.col("case_master_id").alias("_master"))
    defaults = (case_types.select(F.col("case_type_id").alias("_dmaster"), F.explode("default_states").alias("d"))
                .groupBy("_dmaster", F.col("d.state_id").alias("_dstate"))
                .agg(F.min("d.def_state_id").alias("_def_state")))
    typed = (cases.select("case_id", "case_type_id", "state_id", "application_type_id", "service_level_id")
             .join(types, "case_type_id")
             .join(defaults, (F.col("_master") == F.col("_dmaster")) & (F.col("state_id") == F.col("_dstate")),
                   "left"))
    expanded = (typed
                .withColumn("k_master", F.explode(_or_null("_master", "int")))
                .withColumn("k_type", F.explode(_or_null("case_type_id", "int")))
                .withColumn("k_state", F.explode(F.array_distinct(
                    F.array(F.col("state_id"), F.col("_def_state"), F.lit(None).cast("string")))))
                .withColumn("k_app", F.explode(_or_null("application_type_id", "int")))
                .withColumn("k_level", F.explode(_or_null("service_level_id", "int"))))
    cat = categories.alias("cat")
    cond = (F.col("cat.case_master_id").eqNullSafe(F.col("k_master"))
            & F.col("cat.case_type_id").eqNullSafe(F.col("k_type"))
            & F.col("cat.state_id").eqNullSafe(F.col("k_state"))
            & F.col("cat.application_type_id").eqNullSafe(F.col("k_app"))
            & F.col("cat.service_level_id").eqNullSafe(F.col("k_level")))
    return (expanded.join(cat, cond)
            .select("case_id", F.col("cat.case_category_id").alias("case_category_id"),
                    F.col("cat.case_category_level").alias("case_category_level")))


# ---------------------------------------------------------------- level 2

VIEW_KEYS = ["case_id", "case_category_id", "case_category_level", "work_code_id", "status_id", "actor_id",
             "price_list_id", "price_large_entity_flag", "currency_id", "designated_state_id", "price_chargeable"]


#: Tasks over which the cases of one category and work code are dealt when they meet its prices.
PARTS = 16


def _in_force(price_entries: DataFrame, params: PostingParams) -> DataFrame:
    """Non-diary price entries in force."""
    return price_entries.where(F.col("validate_from_diary").isNull() & (F.col("price_change_date") <= as_of_col(params)))


def _with_categories(pairs: DataFrame, case_cats: DataFrame) -> DataFrame:
    """The distinct (case, code) pairs with an array of their case's categories, ``_cats``."""
    per_case = case_cats.groupBy("case_id").agg(
        F.collect_set(F.struct("case_category_id", "case_category_level")).alias("_cats"))
    return pairs.select("case_id", "work_code").distinct().join(per_case, "case_id")


def _with_prices(wanted: DataFrame, price_entries: DataFrame, params: PostingParams) -> DataFrame:
    """The view rows of cases, codes and categories.

    A popular code has many cases and many prices, and a row for each two of them. So prices are folded before the join,
    and its rows are neither grouped nor shuffled.
    """
    attributes = [k for k in VIEW_KEYS if k not in ("case_id", "case_category_id", "case_category_level")]
    prices = (_in_force(price_entries, params).groupBy(F.col("category_id").alias("case_category_id"), *attributes)
              .agg(F.max("price_change_date").alias("price_change_date"))
              .withColumn("_part", F.explode(F.array(*[F.lit(part) for part in range(PARTS)]))))
    cases = wanted.withColumnRenamed("work_code", "work_code_id").withColumn(
        "_part", F.pmod(F.xxhash64("case_id"), F.lit(PARTS)).cast("int"))
    return cases.join(prices.hint("merge"), ["case_category_id", "work_code_id", "_part"]).select(*VIEW_KEYS, "price_change_date")


def case_price_view(pairs: DataFrame, case_cats: DataFrame, price_entries: DataFrame,
                    params: PostingParams) -> DataFrame:
    """Latest non-diary change in force per case, category and price attributes, for requested pairs."""
    wanted = _with_categories(pairs, case_cats).select("case_id", "work_code", F.inline("_cats"))
    return _with_prices(wanted, price_entries, params)


def best_categories(pairs: DataFrame, case_cats: DataFrame, price_entries: DataFrame,
                    params: PostingParams) -> DataFrame:
    """The categories at the most specific level that has a price, per (case, code); NULL counts as the lowest level.

    The ranking only needs to know which categories have a non-diary price in force for a code, not the prices.
    """
    priced = (_in_force(price_entries, params).groupBy(F.col("work_code_id").alias("work_code"))
              .agg(F.collect_set("category_id").alias("_priced")))
    reachable = (_with_categories(pairs, case_cats).join(priced, "work_code")
                 .withColumn("_cats", F.filter("_cats", lambda c: F.array_contains("_priced", c["case_category_id"]))))

    def level(category: Column) -> Column:
        return F.coalesce(category["case_category_level"].cast("bigint"), F.lit(-2 ** 63))

    best = reachable.withColumn("_best", F.array_min(F.transform("_cats", level)))
    return best.select("case_id", "work_code", F.inline(F.filter("_cats", lambda c: level(c) == F.col("_best"))))


def best_category_level(best: DataFrame, price_entries: DataFrame, params: PostingParams) -> DataFrame:
    """The rows of ``case_price_view`` in the best categories, without building the whole view."""
    return _with_prices(best, price_entries, params)


def case_price_lists(cases: DataFrame, case_roles: DataFrame, actors: DataFrame, price_lists: DataFrame,
                     params: PostingParams) -> DataFrame:
    """Each case's paying actor (0 when none), its own price list and the default list."""
    seq = F.col("case_role_sequence")
    payer = (case_roles.where(F.col("role_type_id") == params.paying_role)
             .groupBy("case_id")
             .agg(F.min(F.struct(seq.isNull().alias("n"), seq.alias("s"), F.col("actor_id").alias("a")))
                  .alias("_p"))
             .select("case_id", F.col("_p.a").alias("actor_id")))
    lists = actors.select(F.col("name_id").alias("actor_id"), F.col("price_list_id").alias("_own"))
    default = price_lists.where(F.col("is_default") == 1).agg(F.min("price_list_id").alias("default_list_id"))
    out = (cases.select("case_id").join(payer, "case_id", "left")
           .withColumn("actor_id", F.coalesce("actor_id", F.lit(0).cast("bigint")))
           .join(lists, "actor_id", "left")
           .withColumn("own_list_id", F.when(F.col("actor_id") != 0, F.col("_own"))))
    return with_scalar(out, default).select("case_id", "actor_id", "own_list_id", "default_list_id")


CANDIDATE_COLUMNS = REQUEST + ["pass", "actor_id", "login_id", "price_list_id", "currency_id", "price",
                               "price_change_date"]


def usable_prices(price_entries: DataFrame, params: PostingParams) -> DataFrame:
    """Entries in force that a request may use: a non-diary price in force shares their category, code, status, client,
    list and currency."""
    keys = ["category_id", "work_code_id", "status_id", "actor_id", "price_list_id", "currency_id"]
    return (price_entries.where(F.col("price_change_date") <= as_of_col(params))
            .join(_in_force(price_entries, params).select(*keys), keys, "left_semi").select(*price_entries.columns))


def _places(lists: DataFrame, best: DataFrame, repeat: bool = True) -> DataFrame:
    """Where a case and code looks for prices: its best categories, on its own list (pass 1) and the default list (pass 2).

    Without ``repeat``, pass 2 is left out where it looks on the same list as pass 1, since it finds nothing new there.
    """
    passes = (lists.select("case_id", F.col("actor_id").alias("case_actor"), F.inline(F.array(
                  F.struct(F.lit(1).alias("pass"), F.coalesce("own_list_id", "default_list_id").alias("price_list_id")),
                  F.struct(F.lit(2).alias("pass"), F.col("default_list_id").alias("price_list_id")))))
              .where(F.col("price_list_id").isNotNull()).distinct())
    if not repeat:
        passes = passes.groupBy("case_id", "case_actor", "price_list_id").agg(F.min("pass").alias("pass"))
    return best.select("case_id", "work_code", F.col("case_category_id").alias("category_id")).join(passes, "case_id")


def price_candidates(requests: DataFrame, lists: DataFrame, best: DataFrame, price_entries: DataFrame,
                     params: PostingParams) -> DataFrame:
    """Entries in force in the best categories, per request and pass (own list, then default list).

    Keeps ``case_actor`` for the client preference that follows.
    """
    prices = usable_prices(price_entries, params).distinct().withColumn("work_code", F.col("work_code_id"))
    login_ok = (F.lower("login_id") == F.lower("login")) | (F.col("login_id") == "^")
    searches = requests.select(*REQUEST).join(_places(lists, best), ["case_id", "work_code"])
    return (searches.join(prices, ["category_id", "work_code", "price_list_id"]).where(login_ok)
            .select(*REQUEST, "pass", "case_actor", *price_entries.columns))


def deciding_candidates(requests: DataFrame, lists: DataFrame, best: DataFrame, price_entries: DataFrame,
                        params: PostingParams) -> DataFrame:
    """The candidates that can decide a request's rate: one any-user price per pass, and up to three of the user's own per
    category and pass.

    ``price_candidates`` pairs every request with the prices of all clients. The preferences that follow only ever choose
    a price of the case's own client or of any client. One of the user's prices for another client is kept too, because
    it rules out the any-user prices. Of prices alike in user and client, only the latest can win.

    Any-user prices are settled per case and code, before they meet the users. Only requests at places that hold prices
    of single users look for their own.
    """
    place = ["category_id", "work_code", "price_list_id"]
    prices = usable_prices(price_entries, params).withColumnRenamed("work_code_id", "work_code")
    columns = ["actor_id", "login_id", "currency_id", "price", "price_change_date"]
    latest = [(as_of_col(params) - F.col("price_change_date")).alias("age"), F.col("price").isNull().alias("none"), F.col("price"), F.col("currency_id")]
    any_user, any_client = F.col("login_id") == "^", F.col("actor_id") == 0

    def first(where: Column, name: str) -> Column:
        return F.min_by(F.struct(*columns), F.when(where, F.struct(*latest))).alias(name)

    def found(*names: str) -> Column:
        return F.inline(F.array_compact(F.array(*names)))

    user, client = F.lower("login_id").alias("_user"), F.col("actor_id").alias("case_actor")
    general = prices.groupBy(*place).agg(first(any_user & any_client, "_c1"), F.max(~any_user).alias("_of_users"))
    of_client = prices.where(any_user & ~any_client).groupBy(*place, client).agg(first(F.lit(True), "_c2"))
    of_user = prices.where(~any_user).groupBy(*place, user).agg(first(any_client, "_c3"), first(~any_client, "_c4"))
    of_both = prices.where(~any_user & ~any_client).groupBy(*place, user, client).agg(first(F.lit(True), "_c5"))
    places, requests = _places(lists, best, repeat=False).join(general, place), requests.select(*REQUEST)
    kept, theirs = ["price_list_id", *columns], F.col("actor_id") == F.col("case_actor")
    shared = (places.join(of_client, [*place, "case_actor"], "left")
              .select("case_id", "work_code", "pass", "case_actor", "price_list_id", found("_c1", "_c2"))
              .groupBy("case_id", "work_code", "pass", "case_actor").agg(F.min_by(F.struct(*kept), F.struct(~theirs, *latest)).alias("_p")))
    own = (requests.join(places.where("_of_users").drop("_c1", "_of_users"), ["case_id", "work_code"]).withColumn("_user", F.lower("login"))
           .join(of_user, [*place, "_user"]).join(of_both, [*place, "_user", "case_actor"], "left"))
    return (requests.join(shared, ["case_id", "work_code"]).select(*REQUEST, "pass", "case_actor", "_p.*")
            .unionByName(own.select(*REQUEST, "pass", "case_actor", "price_list_id", found("_c3", "_c4", "_c5"))))


def prefer_login_prices(candidates: DataFrame) -> DataFrame:
    """Per request and pass: the user's own rows if any, else the any-user rows."""
    w = Window.partitionBy(*REQUEST, "pass")
    mine = F.lower("login_id") == F.lower("login")
    return (candidates.withColumn("_any_mine", F.max(mine).over(w))
            .where(F.when(F.col("_any_mine"), mine).otherwise(F.col("login_id") == "^"))
            .drop("_any_mine"))


def prefer_actor_prices(candidates: DataFrame) -> DataFrame:
    """Then the paying client's rows if any, else the any-client rows; no going back."""
    w = Window.partitionBy(*REQUEST, "pass")
    theirs = F.col("actor_id") == F.col("case_actor")
    return (candidates.withColumn("_any_theirs", F.max(theirs).over(w))
            .where(F.when(F.col("_any_theirs"), theirs).otherwise(F.col("actor_id") == 0))
            .drop("_any_theirs"))


def price_list_rate(survivors: DataFrame) -> DataFrame:
    """The latest surviving row per request, pass 1 before pass 2."""
    order = [F.col("pass").asc(), F.to_date("price_change_date").desc(), F.col("price_change_date").desc(),
             F.col("price").asc_nulls_last(), F.col("currency_id").asc_nulls_last()]
    w = Window.partitionBy(*REQUEST).orderBy(*order)
    return (survivors.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select(*REQUEST, "pass", "price", "currency_id", "price_list_id", "actor_id", "price_change_date"))


def price_list_stages(requests: DataFrame, cases: DataFrame, case_roles: DataFrame, actors: DataFrame,
                      case_types: DataFrame, categories: DataFrame, price_entries: DataFrame,
                      price_lists: DataFrame, params: PostingParams) -> dict[str, DataFrame]:
    """Every stage of the price-list search, keyed by name."""
    reqs = requests.select(*REQUEST).distinct()
    cats = case_categories(cases, case_types, categories)
    view = case_price_view(reqs, cats, price_entries, params)
    best = best_categories(reqs, cats, price_entries, params)
    lists = case_price_lists(cases, case_roles, actors, price_lists, params)
    cands = price_candidates(reqs, lists, best, price_entries, params)
    by_login = prefer_login_prices(cands)
    # The rate needs no more than the candidates that can decide it. All windows below are over a request.
    deciding = deciding_candidates(reqs, lists, best, price_entries, params).repartition(*REQUEST)
    return {"case_categories": cats, "case_price_view": view,
            "best_category_level": best_category_level(best, price_entries, params),
            "case_price_lists": lists, "price_candidates": cands, "prefer_login_prices": by_login,
            "prefer_actor_prices": prefer_actor_prices(by_login),
            "price_list_rate": price_list_rate(prefer_actor_prices(prefer_login_prices(deciding)))}


# ---------------------------------------------------------------- level 3

def name_case_roles(case_roles: DataFrame, actors: DataFrame) -> DataFrame:
    """Case roles whose actor is a registered entity."""
    entities = actors.where(F.col("entity_id").isNotNull()).select(F.col("entity_id").alias("actor_id"))
    return (case_roles.join(entities, "actor_id", "left_semi")
            .select(F.col("actor_id").alias("name_id"), "case_id", "case_role_sequence", "role_type_id"))


def person_rate(requests: DataFrame, persons: DataFrame, ncr: DataFrame) -> DataFrame:
    """A fee earner's special rate for the case and code, if one applies.

    Rates that hold for any client are reduced to the best for each login and work code, and for each login, before they
    meet the requests. A client's own rates meet the few clients of a request's case. So a busy fee earner's requests
    are never paired with all of their rates.
    """
    rates = (persons.select(F.lower("login_id").alias("_lk"), F.explode("rates").alias("r"))
             .select("_lk", "r.*"))
    named = ncr.select("name_id").distinct().withColumn("_named", F.lit(True))
    rates = rates.join(named, "name_id", "left")
    reqs = requests.select(*REQUEST).distinct().withColumn("_lk", F.lower("login"))
    found = ["rate_id", "work_code_id", "hourly_rate", "name_id", "role_type_id", "currency"]
    anyone = rates.where((F.col("name_id").isNull() | F.col("_named").isNull()) & F.col("role_type_id").isNull())
    first = F.min_by(F.struct(*found), F.struct(F.col("name_id").isNull(), "rate_id")).alias("_r")
    by_code = anyone.where(F.col("work_code_id").isNotNull()).groupBy("_lk", F.col("work_code_id").alias("work_code")).agg(first)
    by_login = anyone.where(F.col("work_code_id").isNull()).groupBy("_lk").agg(first)
    roles = ncr.select("case_id", F.col("name_id").alias("_n"), F.col("role_type_id").alias("_role"))
    own = reqs.join(roles, "case_id").join(rates.where(F.col("_named")).withColumnRenamed("_lk", "_rk"),
                                           (F.col("_lk") == F.col("_rk")) & (F.col("_n") == F.col("name_id")))
    own = own.where((F.col("role_type_id").isNull() | (F.col("role_type_id") == F.col("_role")))
                    & (F.col("work_code_id").isNull() | (F.col("work_code_id") == F.col("work_code"))))
    order = [F.col("role_type_id").desc_nulls_last(), F.col("work_code_id").isNull().asc(),
             F.col("name_id").isNull().asc(), F.col("rate_id").asc()]
    w = Window.partitionBy(*REQUEST).orderBy(*order)
    return (own.select(*REQUEST, *found)
            .unionByName(reqs.join(by_code, ["_lk", "work_code"]).select(*REQUEST, "_r.*"))
            .unionByName(reqs.join(by_login, "_lk").select(*REQUEST, "_r.*"))
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select(*REQUEST, "rate_id", "hourly_rate", "currency"))


# ---------------------------------------------------------------- level 4

def person_default_rate(persons: DataFrame) -> DataFrame:
    return persons.select("login_id", float_to_money(F.col("hourly_rate")).alias("rate"))


# ---------------------------------------------------------------- cascade

def rate_cascade(requests: DataFrame, wc_rate: DataFrame, pl_rate: DataFrame, p_rate: DataFrame,
                 default_rate: DataFrame) -> DataFrame:
    """The first rate among the four levels; zero stops the search, a NULL price fails it."""
    l1 = wc_rate.select(F.col("work_code_id").alias("work_code"), F.col("rate").alias("_r1"))
    l2 = pl_rate.select(*REQUEST, F.col("price").alias("_r2"), F.col("currency_id").alias("_c2"),
                        F.lit(True).alias("_has2"))
    l3 = p_rate.select(*REQUEST, F.col("hourly_rate").alias("_r3"), F.col("currency").alias("_c3"),
                       F.lit(True).alias("_has3"))
    l4 = (default_rate.groupBy(F.lower("login_id").alias("_lk")).agg(F.min("rate").alias("_r4")))
    out = (requests.select(*REQUEST).distinct()
           .join(l1, "work_code", "left")
           .join(l2, REQUEST, "left")
           .join(l3, REQUEST, "left")
           .withColumn("_lk", F.lower("login")).join(l4, "_lk", "left"))
    level = (F.when(F.col("_r1").isNotNull(), 1).when(F.col("_has2"), 2)
             .when(F.col("_r3").isNotNull(), 3).when(F.col("_r4").isNotNull(), 4))
    out = out.withColumn("rate_level", level)
    rate = (F.when(F.col("rate_level") == 1, F.col("_r1")).when(F.col("rate_level") == 2, F.col("_r2"))
            .when(F.col("rate_level") == 3, F.col("_r3")).when(F.col("rate_level") == 4, F.col("_r4")))
    currency = (F.when(F.col("rate_level") == 2, F.col("_c2")).when(F.col("rate_level") == 3, F.col("_c3"))
                .when((F.col("rate_level") == 4) & F.col("_has3"), F.col("_c3")))
    return out.select(*REQUEST, rate.cast("decimal(15,2)").alias("rate"), F.col("rate_level").cast("int"),
                      currency.alias("rate_currency"),
                      F.coalesce((F.col("rate_level") == 2) & F.col("_r2").isNull(), F.lit(False)).alias("null_price"))


def rate_stages(requests: DataFrame, t, params: PostingParams, stash=lazy) -> dict[str, DataFrame]:
    """All rate stages for the requests, over the tables ``t``.

    ``stash`` keeps the rates from price lists and from persons, so the shuffles of the one search are gone before the next.
    """
    reqs = requests.select(*REQUEST).distinct()
    stages = price_list_stages(reqs, t.cases, t.case_roles, t.actors, t.case_types, t.categories,
                               t.price_entries, t.price_lists, params)
    stages["price_list_rate"] = stash(stages["price_list_rate"], "price_list_rate")
    stages["work_code_rate"] = work_code_rate(t.work_codes)
    stages["name_case_roles"] = name_case_roles(t.case_roles, t.actors)
    stages["person_rate"] = stash(person_rate(reqs, t.persons, stages["name_case_roles"]), "person_rate")
    stages["person_default_rate"] = person_default_rate(t.persons)
    stages["rate_cascade"] = rate_cascade(reqs, stages["work_code_rate"], stages["price_list_rate"],
                                          stages["person_rate"], stages["person_default_rate"])
    return stages


# ---------------------------------------------------------------- currency

def case_currency(cases: DataFrame, case_roles: DataFrame, actors: DataFrame, params: PostingParams) -> DataFrame:
    """Currency of the single first paying client; ``payer_count`` > 1 flags ambiguity."""
    payers = (case_roles.where((F.col("role_type_id") == params.paying_role) & (F.col("case_role_sequence") == 1))
              .groupBy("case_id")
              .agg(F.count_distinct("actor_id").cast("int").alias("payer_count"), F.min("actor_id").alias("_a")))
    cur = actors.select(F.col("name_id").alias("_a"), F.col("currency_id").alias("_cur"))
    return (cases.select("case_id").join(payers, "case_id", "left")
            .join(cur, "_a", "left")
            .select("case_id", F.coalesce("payer_count", F.lit(0)).alias("payer_count"),
                    F.when(F.col("payer_count") == 1, F.col("_cur")).alias("currency_id")))


def system_currency(currencies: DataFrame) -> DataFrame:
    return currencies.where(F.col("is_default") == 1).agg(F.min("currency_id").alias("currency_id"))


def with_currency(cascade: DataFrame, case_cur: DataFrame, system_cur: DataFrame,
                  params: PostingParams) -> DataFrame:
    """Add ``currency_id``: the rate's currency, else the case payer's (or the system's), else the fallback."""
    out = cascade.join(case_cur.select("case_id", "payer_count", F.col("currency_id").alias("_case_cur")),
                       "case_id", "left")
    own = F.col("rate_currency")
    if params.use_system_currency:
        out = with_scalar(out, system_cur.select(F.col("currency_id").alias("_sys_cur")))
        ambiguous = F.lit(False)
        base = F.col("_sys_cur")
    else:
        ambiguous = own.isNull() & (F.coalesce("payer_count", F.lit(0)) > 1)
        base = F.col("_case_cur")
    fallback = F.lit(params.fallback_currency).cast("string")
    out = out.withColumn("ambiguous", ambiguous)
    currency = F.coalesce(own, F.when(~F.col("ambiguous"), F.coalesce(base, fallback)))
    return out.select(*cascade.columns, currency.alias("currency_id"), "ambiguous")


def currency_cascade(cascade: DataFrame, case_cur: DataFrame, system_cur: DataFrame,
                     params: PostingParams) -> DataFrame:
    """The currency of each request, and whether it is ambiguous."""
    return with_currency(cascade, case_cur, system_cur, params).select(*REQUEST, "currency_id", "ambiguous")
