"""Tier choice, totals per client and what a scan of messages reads, on rows built here."""

from decimal import Decimal

from timebill.operators import discounts as D
from timebill.plans import intake
from timebill.plans.reports import totals_by_client


def test_greatest_reached_tier_wins_and_ties_go_to_the_least_discount(spark):
    tiers = spark.createDataFrame(
        [(1, "A", 7, "0", "@*0.1", 1), (1, "A", 7, "100", "@*0.2", 1), (1, "A", 5, "100", "@*0.3", 1),
         (1, "A", 7, "500", "@*0.4", 1), (2, "A", 9, "50", "5", 2)],
        "case_id long, work_code string, discount_id int, threshold string, formula string, discount_type int")
    tiers = tiers.withColumn("threshold", tiers.threshold.cast("decimal(14,2)"))
    requests = spark.createDataFrame(
        [("low", 0, 1, "A", "99.99"), ("edge", 0, 1, "A", "100"), ("high", 0, 1, "A", "9000"),
         ("under", 0, 2, "A", "49"), ("unpriced", 0, 1, "A", None), ("other code", 0, 1, "B", "100")],
        "group_id string, tag_pos int, case_id long, work_code string, gross string")
    requests = requests.withColumn("gross", requests.gross.cast("decimal(16,4)"))
    got = {r.group_id: (r.discount_id, r.threshold, r.formula) for r in D.discount_tier(requests, tiers).collect()}
    assert got == {"low": (7, Decimal("0.00"), "@*0.1"), "edge": (5, Decimal("100.00"), "@*0.3"),
                   "high": (7, Decimal("500.00"), "@*0.4")}


def test_requests_that_hold_their_tier_are_charged_without_a_shuffle(spark):
    tier = "struct<discount_id: int, threshold: decimal(14,2), formula: string, discount_type: int>"
    requests = spark.createDataFrame(
        [("less", 0, "100", (7, Decimal(0), "@*0.1", 1)), ("more", 0, "100", (8, Decimal(0), "5", 2)), ("plain", 0, "100", None),
         ("bad", 0, "100", (9, Decimal(0), "@/0", 1)), ("unpriced", 0, None, None)], f"group_id string, tag_pos int, gross string, tier {tier}")
    requests = requests.select("*", requests.gross.cast("decimal(16,4)").alias("g"), requests.gross.cast("decimal(15,2)").alias("rate"))
    charged = D.total_charge(requests.drop("gross").withColumnRenamed("g", "gross"))
    assert {r.group_id: (r.net, r.bad_discount) for r in charged.collect()} == {
        "less": (Decimal(90), False), "more": (Decimal(105), False), "plain": (Decimal(100), False), "bad": (None, True), "unpriced": (None, False)}
    assert "Exchange" not in charged._jdf.queryExecution().executedPlan().toString()


def test_totals_by_client(spark):
    lines = spark.createDataFrame(
        [(1, 10, "1.50"), (1, 10, "2.50"), (2, 10, "3.00"), (2, 20, "4.00"), (3, 10, "5.00"), (3, None, None)],
        "case_id long, currency_id int, amount string")
    lines = lines.withColumn("amount", lines.amount.cast("decimal(14,2)"))
    payers = spark.createDataFrame([(1, 77), (2, 77)], "case_id long, actor_id long")
    got = {tuple(r) for r in totals_by_client(lines, payers, ("currency_id",), {"net": "amount"}).collect()}
    assert got == {(77, 10, 3, Decimal("7.00")), (77, 20, 1, Decimal("4.00")), (0, 10, 1, Decimal("5.00")),
                   (0, None, 1, None)}


def test_work_codes_are_found_without_reading_message_texts(spark, sf_small, capsys):
    intake.group_work_code(spark, sf_small).explain()
    scan = next(line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line)
    assert "activity_type_code" in scan and "description" not in scan
