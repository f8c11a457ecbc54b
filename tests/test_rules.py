"""Billing rules on small rows built here, including odd ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from timebill.config import PostingParams
from timebill.functions.formulas import compile_formula, evaluate_batch
from timebill.operators import discounts as D
from timebill.operators import intake as I
from timebill.operators import narratives as N
from timebill.sources import schemas


def groups(spark, rows):
    """time_groups rows from (group_id, description, total, narrative_type, weighting, time_rows, tags)."""
    data = []
    for gid, desc, total, ntype, w, trows, tags in rows:
        data.append((gid, dt.datetime(2025, 3, 1, 12, 0), desc, total, ntype, ("u1", None, w),
                     [(t, "/Cases/") for t in tags], trows))
    return spark.createDataFrame(data, schemas.TIME_GROUPS)


def row(hour, secs, code="DRAFT", app="Thinking", title=None, offset=0, first=0):
    return (app, title, hour, first, offset, secs, code)


def facts(spark, rows, params=PostingParams()):
    return I.group_facts(I.distinct_groups(groups(spark, rows)), params)


def test_chargeable_hours_examples(spark):
    df = facts(spark, [
        ("a", None, 900, None, 50, [row(2025030110, 600), row(2025030110, 300)], ["C1"]),
        ("b", None, 1500, None, 50, [row(2025030110, 600), row(2025030110, 300)], ["C1"]),
        ("c", None, 900, None, 50, [row(2025030110, 600, "ADMIN"), row(2025030110, 300, "ADMIN")], ["C1"]),
    ])
    got = {r.group_id: (r.worked_hours, r.chargeable_hours, r.edited) for r in I.chargeable_hours(df).collect()}
    assert got["a"] == (Decimal("0.25"), Decimal("0.13"), False)
    assert got["b"] == (Decimal("0.25"), Decimal("0.42"), True)
    assert got["c"] == (Decimal("0.25"), Decimal("0.00"), True)


def test_group_work_code_counts_null_as_a_value(spark):
    df = facts(spark, [
        ("same", None, 10, None, 100, [row(2025030110, 5), row(2025030110, 5)], []),
        ("mixed", None, 10, None, 100, [row(2025030110, 5, "A"), row(2025030110, 5, "B")], []),
        ("null", None, 10, None, 100, [row(2025030110, 5, None), row(2025030110, 5, "A")], []),
        ("empty", None, 10, None, 100, [row(2025030110, 5, "")], []),
        ("none", None, 10, None, 100, [], []),
    ])
    got = {r.group_id: r.work_code for r in I.group_work_code(df).collect()}
    assert got == {"same": "DRAFT", "mixed": None, "null": None, "empty": None, "none": None}


def test_one_missing_case_stops_a_group(spark):
    rows = [("one", 1, 1), ("lost", None, 1), ("mixed", 1, 2), ("mixed", None, 2), ("both", 1, 2), ("both", 2, 2)]
    requests = spark.createDataFrame(rows, "group_id string, case_id long, tag_count int")
    assert sorted((r.group_id, r.case_id) for r in I.complete_requests(requests).collect()) == [("both", 1), ("both", 2), ("one", 1)]


def test_activity_date_in_zone(spark):
    df = facts(spark, [("g", None, 10, None, 100, [row(2018110121, 5), row(2018110200, 5)], [])],
               PostingParams(zone="Asia/Manila"))
    r = I.activity_start_date(df).first()
    assert r.activity_date == dt.date(2018, 11, 2)


def test_charge_narrative_example(spark):
    df = facts(spark, [("g", "Work", 301, I.NARRATIVE_WITH_ROWS, 100,
                        [row(2018110109, 120, offset=480), row(2018110109, 181, app="Videocall", offset=480)], [])])
    text = N.charge_narrative(df).first().narrative
    assert text == ("Work\n\r\n17:00 - 17:59\n- 2m - Thinking - No window title available\n"
                    "- 3m 1s - Videocall - No window title available")


def test_narrative_hours_sorted_and_titles(spark):
    df = facts(spark, [("g", None, 10, I.NARRATIVE_WITH_ROWS, 100,
                        [row(2025030123, 3723, app="@_Word_@", title="@_empty_@"),
                         row(2025030100, 0, app="Mail", title="")], [])])
    lines = {r.row_pos: r for r in N.activity_lines(df).collect()}
    assert (lines[0].local_hour, lines[0].duration, lines[0].app, lines[0].title) == (
        "23", "1h 2m 3s", "Word", "No window title available")
    assert (lines[1].duration, lines[1].title) == ("0s", "")
    text = N.charge_narrative(df).first().narrative
    assert text.index("00:00 - 00:59") < text.index("23:00 - 23:59")


def test_registration_summary_example(spark):
    df = facts(spark, [("g", "x", 300, None, 100, [row(2025030110, 360), row(2025030110, 360)], [])])
    text = N.registration_narrative(df, summary=True).first().narrative
    assert text.endswith("Total Worked Time: 12m\nTotal Chargeable Time: 5m")


def test_registration_summary_weighted(spark):
    df = facts(spark, [("g", None, 720, None, 50, [row(2025030110, 360), row(2025030110, 360)], [])])
    text = N.registration_narrative(df, summary=True).first().narrative
    assert text.endswith("Total Chargeable Time: 6m\n\r\nThe chargeable time has been weighed based on an "
                         "experience factor of 50%.")


def test_formulas(spark):
    cases = [("@ * 0,05", "80", 4.0), ("@ / 8 + 2", "80", 12.0), ("x*0.2", "10", 2.0),
             ("abs(@ - 100) * 0.05", "80", 1.0), ("-(@) % 7", "80", -3.0), ("sqrt(@)", "81", 9.0),
             ("@ / 0", "80", None), ("@ % 0", "80", None), ("@ ^ 2", "80", None), ("0.1@", "80", None),
             ("", "80", None), ("@ -- 1", "80", None), ("foo(@)", "80", None), ("log(@)", "0", None),
             (None, "80", None)]
    df = spark.createDataFrame([(f, g) for f, g, _ in cases], "formula string, g string").select(
        "formula", F.col("g").cast("decimal(16,4)").alias("gross"))
    got = {(r.formula, float(r.gross)): (r.adjustment, r.valid) for r in D.apply_price_formulas(df).collect()}
    for f, g, want in cases:
        adj, valid = got[(f, float(g))]
        if want is None:
            assert not valid and adj is None, f
        else:
            assert valid and abs(adj - want) < 1e-9, f


def test_formula_grammar_rejects_python_names():
    assert compile_formula("__import__('os')") is None
    assert compile_formula("(@ + 1) * 2") is not None


def test_numbers_with_exponents():
    import pandas as pd

    cases = [("@*1e-1", 8.0), ("2,5E+2 * @ / 8 + 2", 2502.0), ("@ * .5e1", 400.0), ("1.e2 - @", 20.0), ("exp(0)*@", 80.0), ("1e0*exp(0)", 1.0),
             ("1e * @", None), ("1e1.5 * @", None), ("1 e1", None), ("e1", None), ("1e1e1", None), ("2exp(0)", None), ("1e+", None), ("1e999", None), ("@e1", None)]
    found = evaluate_batch(pd.Series([text for text, _ in cases]), pd.Series([80.0] * len(cases)))
    for (text, want), got in zip(cases, found, strict=True):
        assert (got != got) if want is None else got == want, text


def charged(spark, rows):
    """Requests (hours, rate, tier type, formula) priced by the discount and money steps."""
    data = [(f"g{i}", 0, Decimal(h), Decimal(r), t, f) for i, (h, r, t, f) in enumerate(rows)]
    df = spark.createDataFrame(
        data, "group_id string, tag_pos int, chargeable_hours decimal(8,2), rate decimal(15,2), "
              "discount_type int, formula string")
    priced = D.with_gross(df.drop("discount_type", "formula"))
    tiers = D.with_gross(df).where(F.col("discount_type").isNotNull()).select(
        "group_id", "tag_pos", "gross", F.lit(1).cast("bigint").alias("discount_id"), "formula", "discount_type")
    return {r.group_id: r for r in D.charge_metrics(D.total_charge(priced, tiers)).collect()}


def test_total_charge_examples(spark):
    got = charged(spark, [("8", "10", 1, "@ * 0.1"), ("8", "10", 2, "@ * 0.1"), ("1.05", "1", 1, "@ * 0.1"),
                          ("2", "0", 1, "@ * 0.1"), ("2", "10", None, None), ("2", "10", 3, "@ * 0.1"),
                          ("2", "10", 1, "@ / 0"), ("0", "10", 1, "5")])
    assert round(got["g0"].net, 2) == Decimal("72.00")
    assert round(got["g1"].net, 2) == Decimal("88.00")
    assert round(got["g2"].net, 2) == Decimal("0.94")
    assert got["g3"].net == 0
    assert got["g4"].net == Decimal("20")
    assert got["g5"].bad_discount and got["g5"].net is None
    assert got["g6"].bad_discount
    assert round(got["g7"].net, 2) == Decimal("-5.00")


def test_charge_metrics_examples(spark):
    got = charged(spark, [("10", "10", 1, "@ * 0.25"), ("10", "20", 2, "@ * 0.5"), ("4", "25", None, None)])
    assert (got["g0"]._discount_amount, got["g0"]._discount_pct) == (Decimal("-25.00"), Decimal("-25"))
    assert (got["g1"]._discount_amount, got["g1"]._discount_pct) == (Decimal("100.00"), Decimal("50"))
    assert got["g2"]._effective_rate == Decimal("25.00")
