"""Sync sessions, tags on record, JSON messages, cases named in texts and ledger comparisons, on built rows."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from timebill.plans import analysis
from timebill.plans.posting import post_messages, posting_run
from timebill.session import Stash
from timebill.sources.messages import faulty_bodies, parse_messages
from timebill.sources.tables import load_tables

NOON = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)
CASES = "case_id bigint, case_number string, case_catch_word string"


def cases_of(spark, ids, word="w"):
    return spark.createDataFrame([(i, f"C{i}", word) for i in ids], CASES)


def work_codes(spark, *codes):
    return spark.createDataFrame([(c, "T", None, 0, 1, [("English", c.lower())]) for c in codes],
                                 "work_code_id string, work_code_type string, default_amount decimal(10,2), replace_amount int, is_active int, "
                                 "labels array<struct<language string, text string>>")


def items(published):
    found = {}
    for r in published.collect():
        found.setdefault(r.task, set()).add(r.item)
    return found


def test_json_faults(spark):
    # Messages made up for the test, most of them damaged on purpose.
    good = ('{"group_id":"g","posted_at":"2025-01-01T00:00:00Z","total_duration_secs":5,"user":{"external_id":"x"},'
            '"tags":[{"name":"n","path":"p"}],"time_rows":[{"duration_secs":3}]}')
    bodies = {None: [good, f" {good}\n", good.replace(",", " ,\n "), good[:-1] + ',"source":"web"}', good.replace('"x"', "null")],
              "NOT_JSON": [None, "", "null", "[]", good[:-1], good + " x", good + "{}", f"{good},{good}", f"[{good}]"],
              "MISSING_FIELD": ["{}", good.replace('"tags"', '"tag"'), good.replace('{"external_id":"x"}', "null")],
              "BAD_VALUE": [good.replace(":5", ':"n/a"'), good.replace(":3", ":3.5"), good.replace(":5", ":5000000000"), good.replace("2025-01-01T00:00:00Z", "soon")]}
    rows = [(f"{fault}/{i}", body) for fault, some in bodies.items() for i, body in enumerate(some)]
    found = parse_messages(spark.createDataFrame(rows, "group_id string, body string")).collect()
    assert {r.group_id: r.fault for r in found} == {f"{fault}/{i}": fault for fault, some in bodies.items() for i in range(len(some))}
    assert all((r.message is None) == (r.fault is not None) for r in found) and {r.body for r in found} == {body for _, body in rows}


def test_only_faulty_messages_keep_their_body(spark):
    # Made up for the test; the second body is cut short.
    sound = '{"group_id": "a", "posted_at": "2025-01-01T00:00:00Z", "total_duration_secs": 1, "user": {}, "tags": [], "time_rows": []}'
    messages = spark.createDataFrame([("a", sound), ("b", sound[:-1])], "group_id string, body string")
    found = {r.group_id: (r.body, r.fault) for r in faulty_bodies(parse_messages(messages)).collect()}
    assert found == {"a": (None, None), "b": (sound[:-1], "NOT_JSON")}


def test_json_messages_post_like_the_table(spark, sf_small):
    t = load_tables(spark, sf_small)
    body = F.to_json(F.struct(*reversed(t.time_groups.columns)))
    messages = t.time_groups.select("group_id", body.alias("body")).union(spark.createDataFrame([("broken", "{")], "group_id string, body string"))
    found = {r.group_id: tuple(r)[1:] for r in post_messages(messages, t, Stash(spark, "test-json")).collect()}
    assert found.pop("broken") == ("NOT_JSON", None, None)
    assert found == {r.group_id: (None, r.status, r.reason) for r in posting_run(spark, sf_small).outcomes.collect()}


def test_cases_named_in_texts(spark):
    cases = spark.createDataFrame([(5, "AB12", None), (3, "ab12", None), (7, "Ü9", None), (8, "12", None), (9, "A-1", None)], CASES)
    tag, row = "array<struct<name string, path string>>", "array<struct<description string, duration_secs int>>"
    groups = spark.createDataFrame([
        ("said", "see (aB12), ü9!", [("x", "p")], [("AB12 ab12", 60), ("AB12", None), (None, 9), ("xAB12", 5)]),
        ("tagged", None, [("\tAb12 ", "elsewhere"), (None, None)], []),
        ("none", "AB 12x A-1 AB12_", [], []), ("nothing", None, [], [])], f"group_id string, description string, tags {tag}, time_rows {row}")
    found = {tuple(r) for r in analysis.cases_named(groups, cases).collect()}
    assert found == {("said", 3, 60, True, False), ("said", 7, 0, True, False), ("tagged", 3, 0, False, True), ("none", 3, 0, True, False)}


def test_unbilled_time_that_names_cases(spark, sf_small):
    reasons = {r.group_id: r.reason for r in posting_run(spark, sf_small).outcomes.collect()}
    numbers, want = {}, {}
    for r in sorted(load_tables(spark, sf_small).cases.collect(), key=lambda r: -r.case_id):
        numbers[r.case_number.lower()] = r.case_id
    for g in load_tables(spark, sf_small).time_groups.collect():
        if reasons[g.group_id] in ("NO_TAGS", "UNKNOWN_CASE"):
            named = lambda text: {numbers[w] for w in re.findall(r"[^\W_]+", (text or "").lower()) if w in numbers}
            rows, said, tags = [(named(r.description), r.duration_secs or 0) for r in g.time_rows], named(g.description), set().union(*[named(t.name) for t in g.tags])
            for case in said.union(tags, *[found for found, _ in rows]):
                want[g.group_id, case] = (sum(secs for found, secs in rows if case in found), case in said, case in tags)
    assert want and {(r.group_id, r.case_id): tuple(r)[2:] for r in analysis.untagged_time_cases(spark, sf_small).collect()} == want


def test_same_date_has_no_price_impact(spark, sf_small):
    run = posting_run(spark, sf_small)
    rows = analysis.price_impact(run, run.params.as_of).collect()
    assert rows and all(r.change == 0 and r.lines_before == r.lines_after for r in rows)
    assert sum(r.lines_before for r in rows) == run.posted.count()
    later = analysis.price_impact(run, analysis.ANNOUNCED).agg(F.sum("lines_after"), F.sum("net_after")).first()
    own = run.at(analysis.ANNOUNCED).budget_lines.agg(F.count("*"), F.sum("b_l_amount")).first()
    assert tuple(later) == tuple(own)


def test_double_booked_hours_equal_brute_force(spark, sf_small):
    run, sums = posting_run(spark, sf_small), {}
    cases, logins = {}, {r.group_id: r.login for r in run.checked.collect()}
    for r in run.posted.collect():
        cases.setdefault(r.group_id, set()).add(r.case_id)
    for g in {g.group_id: g for g in run.t.time_groups.collect()}.values():
        for r in g.time_rows if g.group_id in cases else ():
            entry = sums.setdefault((logins[g.group_id].upper(), r.activity_hour), [0, set(), set()])
            entry[0] += r.duration_secs or 0
            entry[1].add(g.group_id)
            entry[2] |= cases[g.group_id]
    want = {(login, hour): (secs, len(groups), len(held)) for (login, hour), (secs, groups, held) in sums.items() if secs > 3600}
    found = analysis.double_booked_hours(spark, sf_small).withColumn("hour", F.date_format("hour", "yyyyMMddHH").cast("int")).collect()
    assert want and {(r.login, r.hour): tuple(r)[2:] for r in found} == want


def test_reconciliation_lists_only_differences(spark):
    day = dt.datetime(2025, 3, 1)
    line = lambda case, amount, currency="EUR": (case, "W", "ann", day, currency, Decimal(amount))
    schema = "case_id bigint, work_code_id string, deb_handlagg string, external_invoice_date timestamp_ntz, currency_id string, b_l_amount decimal(14,2)"
    one = spark.createDataFrame([line(1, "5"), line(1, "7"), line(2, "5"), line(3, "1"), line(3, "3"), line(4, "9", None), line(5, "2")], schema)
    other = spark.createDataFrame([line(1, "7"), line(1, "5"), line(2, "5"), line(2, "5"), line(3, "2"), line(3, "2"), line(4, "9", None), line(6, "2")], schema)
    found = {r.case_id: tuple(r)[5:] for r in analysis.reconcile_ledgers(one, other).collect()}
    amount = lambda x: Decimal(x).quantize(Decimal("0.01"))
    assert found == {2: (1, 2, amount(5), amount(10)), 3: (2, 2, amount(4), amount(4)), 5: (1, 0, amount(2), amount(0)), 6: (0, 1, amount(0), amount(2))}
    assert analysis.reconcile_ledgers(one, one.orderBy("b_l_amount")).count() == 0
