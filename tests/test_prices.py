"""Prices and discounts of clients with many entries and rules, on rows built here."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from timebill.config import PostingParams
from timebill.operators import discounts as D
from timebill.operators import rates as R
from timebill.sources import schemas

PARAMS = PostingParams()


def table(spark, name, rows, **same):
    """A table with its declared schema; ``same`` holds for all rows, and what isn't given is NULL."""
    schema = schemas.TABLES[name]
    return spark.createDataFrame([tuple((same | row).get(c) for c in schema.fieldNames()) for row in rows], schema)


def entry(category, actor=0, login="^", price="100", day=1, **more):
    return {"category_id": category, "actor_id": actor, "login_id": login, "price": price and Decimal(price),
            "price_change_date": dt.datetime(2025, 1, day)} | more


def prices(spark, rows):
    return table(spark, "price_entries", rows, work_code_id="A", status_id=1, price_list_id=1, currency_id="EUR", price_chargeable=1)


def categories(spark, rows):
    return spark.createDataFrame(rows, "case_id long, case_category_id int, case_category_level int")


def above_join(frame, capsys):
    """The steps of a plan that come after its last join."""
    capsys.readouterr()
    frame.explain()
    return capsys.readouterr().out.split("Join")[0]


def test_price_view_folds_prices_before_they_meet_the_cases(spark, capsys):
    pairs = spark.createDataFrame([(1, "A"), (2, "A"), (2, "B")], "case_id long, work_code string")
    found = R.case_price_view(pairs, categories(spark, [(1, 10, 1), (2, 10, 1), (2, 11, None)]), prices(spark, [
        entry(10, day=1), entry(10, day=3), entry(10, day=2), entry(10, day=9, validate_from_diary=0), entry(11, actor=5)]), PARAMS)
    got = sorted((r.case_id, r.case_category_id, r.actor_id, r.price_change_date.day) for r in found.collect())
    assert got == [(1, 10, 0, 3), (2, 10, 0, 3), (2, 11, 5, 1)]
    steps = above_join(found, capsys)
    assert "Exchange" not in steps and "Aggregate" not in steps


def test_best_category_level_keeps_ties_and_ranks_null_lowest(spark, capsys):
    pairs = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A")], "case_id long, work_code string")
    cats = categories(spark, [(1, 10, 2), (1, 11, 2), (1, 12, 3), (1, 13, 1), (2, 10, 2), (2, 14, None), (3, 13, 1)])
    entries = prices(spark, [entry(c) for c in (10, 11, 12, 14)] + [entry(13, validate_from_diary=1)])
    found = R.best_category_level(R.best_categories(pairs, cats, entries, PARAMS), entries, PARAMS)
    assert sorted((r.case_id, r.case_category_id) for r in found.collect()) == [(1, 10), (1, 11), (2, 14)]
    steps = above_join(found, capsys)
    assert "Exchange" not in steps and "Aggregate" not in steps


def test_a_rate_needs_few_of_the_candidates(spark):
    dice = random.Random(1)
    entries = prices(spark, [entry(10, dice.choice([0, 0, *range(1, 60)]), dice.choice(["^", "^", "^", *"abcdefgh"]),
                                   dice.choice([None, "5", "7"]), dice.randint(1, 5), price_list_id=dice.choice([1, 2])) for _ in range(400)])
    best = spark.createDataFrame([(case, "A", 10, 1) for case in range(60)], "case_id long, work_code string, case_category_id int, case_category_level int")
    lists = spark.createDataFrame([(case, case, [None, 1, 2][case % 3], 1) for case in range(60)],
                                  "case_id long, actor_id long, own_list_id int, default_list_id int")
    requests = best.select("case_id", "work_code", F.explode(F.array(*map(F.lit, "ABcxyz"))).alias("login"))

    def rates(candidates):
        return sorted(R.price_list_rate(R.prefer_actor_prices(R.prefer_login_prices(candidates))).collect(), key=str)

    full, few = (step(requests, lists, best, entries, PARAMS) for step in (R.price_candidates, R.deciding_candidates))
    assert rates(full) == rates(few) != []
    assert few.count() <= 5 * 2 * requests.count() < full.count()


def test_any_user_prices_are_settled_before_they_meet_the_users(spark):
    entries = prices(spark, [entry(c, actor, price=str(c + actor), day=day) for c in (10, 11, 12) for actor in (0, 7, 8) for day in (1, 2)]
                     + [entry(12, login="Ann", price="1")])
    best = spark.createDataFrame([(case, "A", c, 1) for case in (1, 2) for c in (10, 11, 12)], "case_id long, work_code string, case_category_id int, case_category_level int")
    lists = spark.createDataFrame([(1, 7, None, 1), (2, 9, 1, 1)], "case_id long, actor_id long, own_list_id int, default_list_id int")
    requests = spark.createDataFrame([(1, "A", "bob"), (2, "A", "bob"), (2, "A", "ann")], "case_id long, work_code string, login string")
    found = R.deciding_candidates(requests, lists, best, entries, PARAMS).collect()
    # Both lists are the same, so only pass 1 looks.
    assert sorted((r.case_id, r.login, r["pass"], r.login_id, r.actor_id, int(r.price)) for r in found) == [
        (1, "bob", 1, "^", 7, 17), (2, "ann", 1, "Ann", 0, 1), (2, "ann", 1, "^", 0, 10), (2, "bob", 1, "^", 0, 10)]


def test_a_charge_needs_few_of_the_discount_rules(spark):
    dice = random.Random(2)
    rules = table(spark, "discount_rules", [
        {"discount_id": n, "actor_id": dice.choice([1, 1, 1, 2]), "case_type_id": dice.choice([None, 0, -1, 1, 2]), "state_id": dice.choice([None, "", "SE", "DK"]),
         "application_type_id": dice.choice([None, 0, 1, 2]), "work_code_type": dice.choice([None, "T", "t", "A"]), "work_code_id": dice.choice([None, "A", "B"]),
         "discount_type": dice.choice([1, 2]), "tiers": [(dice.choice([None, Decimal(0), Decimal(50)]), f"@*0.{n}") for _ in range(dice.randint(0, 2))]} for n in range(300)])
    cases = table(spark, "cases", [{"case_id": n, "case_number": str(n), "case_type_id": n % 4, "state_id": ["SE", "DK", "", "NO"][n // 4 % 4], "application_type_id": n % 3}
                                   for n in range(48)])
    roles = table(spark, "case_roles", [{"case_id": n, "actor_id": actor} for n in range(48) for actor in ([1], [2], [1, 2])[n % 3]], role_type_id=4)
    pairs = cases.select("case_id", F.explode(F.array(*map(F.lit, "ABC"))).alias("work_code"))
    priced = pairs.select("*", F.explode(F.array(F.lit(10), F.lit(60)).cast("array<decimal(16,4)>")).alias("gross")).select(
        "*", F.concat_ws("-", "case_id", "work_code", "gross").alias("group_id"), F.lit(0).alias("tag_pos"))
    stages = D.discount_stages(pairs, cases, roles, rules, PARAMS)
    full, few = (sorted(D.discount_tier(priced, stages[name]).collect()) for name in ("top_priority_discounts", "deciding_discounts"))
    assert full == few != []
    assert stages["deciding_discounts"].count() * 10 < stages["discount_candidates"].count()
