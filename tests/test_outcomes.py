"""Why groups fail, on master data built here: one group for each reason, and one for each pair of neighbouring reasons."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from timebill.plans import reports
from timebill.plans.ledger_store import LedgerStore, post_run, retry_waiting
from timebill.plans.posting import PostingRun
from timebill.session import Stash, new_run_dir
from timebill.sources import schemas
from timebill.sources.tables import BillingTables

CODES = {"PLAIN": None, "LISTED": None, "FIXED": Decimal("50.00"), "HUGE": Decimal("99999999.99")}
DATE = dt.datetime(2024, 1, 1)

#: case number: (payers in first place, currency of the first payer). Cases that end in X have no category, so no price.
CASES = {"GOOD": (1, "EUR"), "TWO": (2, "EUR"), "MONEYLESS": (1, None), "ODDRULE": (1, "EUR"), "TWOX": (2, "EUR"), "MONEYLESSX": (1, None)}


@pytest.fixture(scope="module")
def tables(spark):
    rows = {name: [] for name in schemas.TABLES}
    for i, (number, (payers, currency)) in enumerate(CASES.items(), 1):
        rows["cases"].append((i, number, None, "SE", 1, None, 2 if number.endswith("X") else 1))
        for k in range(payers):
            rows["case_roles"].append((i, 10 * i + k, 4, 1))
            rows["actors"].append((10 * i + k, f"client {i}", None, currency, None))
    rows["persons"] = [("ann", None, None, []), ("bob", None, 100.0, [])]
    rows["work_codes"] = [(code, "T", amount, int(amount is not None), 1, []) for code, amount in CODES.items()]
    rows["case_types"] = [(1, 1, "type", []), (2, None, "other", [])]
    rows["categories"] = [(7, 1, None, None, None, None, 1)]
    rows["price_lists"] = [(3, "default", 1)]
    rows["currencies"] = [("EUR", 1)]
    # A price row without a price.
    rows["price_entries"] = [(7, 0, "LISTED", DATE, 0, None, 1, 3, 0, "EUR", None, None, "^")]
    # One client's rule has an unknown type.
    odd = 10 * (1 + list(CASES).index("ODDRULE"))
    rows["discount_rules"] = [(1, odd, None, None, None, None, None, 9, [(Decimal(0), "@ * 0.1")])]
    rows["time_groups"] = []
    return BillingTables(**{name: spark.createDataFrame(rows[name], schemas.TABLES[name]) for name in schemas.TABLES})


def group(name, cases=("GOOD",), code="FIXED", user="bob", codes=None, secs=3600, total=None, path="/Cases/"):
    time_rows = [("app", "title", 2025030110, 0, 0, secs, c) for c in ([code] if codes is None else codes)]
    return (name, dt.datetime(2025, 3, 1, 12), None, secs * len(time_rows) if total is None else total, None, (user, None, 100), [(c, path) for c in cases], time_rows)


# Each group fails for its reason. A name with "+" says which later check would fail as well, so the order shows.
FAILING = {
    "NO_TAGS": group("NO_TAGS", cases=()),
    "NO_TAGS+NO_ROWS": group("NO_TAGS+NO_ROWS", path="elsewhere", codes=[]),
    "NO_ROWS": group("NO_ROWS", codes=[]),  # without rows there is no work code either
    "BAD_WORK_CODE": group("BAD_WORK_CODE", codes=["PLAIN", "FIXED", None]),
    "BAD_WORK_CODE+UNKNOWN_USER": group("BAD_WORK_CODE+UNKNOWN_USER", codes=[""], user="nobody"),
    "UNKNOWN_USER": group("UNKNOWN_USER", user="nobody"),
    "UNKNOWN_USER+UNKNOWN_CASE": group("UNKNOWN_USER+UNKNOWN_CASE", user="nobody", cases=("GOOD", "GONE")),
    "UNKNOWN_CASE": group("UNKNOWN_CASE", cases=("GOOD", "GONE", "LOST")),
    "UNKNOWN_CASE+NULL_PRICE": group("UNKNOWN_CASE+NULL_PRICE", cases=("GOOD", "GONE"), code="LISTED"),
    "NULL_PRICE": group("NULL_PRICE", code="LISTED"),
    "AMBIGUOUS_PAYER": group("AMBIGUOUS_PAYER", cases=("TWO",)),
    "AMBIGUOUS_PAYER+NO_RATE": group("AMBIGUOUS_PAYER+NO_RATE", cases=("TWOX",), code="PLAIN", user="ann"),
    "NO_CURRENCY": group("NO_CURRENCY", cases=("MONEYLESS",)),
    "NO_CURRENCY+NO_RATE": group("NO_CURRENCY+NO_RATE", cases=("MONEYLESSX",), code="PLAIN", user="ann"),
    "NO_RATE": group("NO_RATE", code="PLAIN", user="ann"),
    "NO_RATE+BAD_DISCOUNT": group("NO_RATE+BAD_DISCOUNT", cases=("ODDRULE",), code="PLAIN", user="ann"),
    "BAD_DISCOUNT": group("BAD_DISCOUNT", cases=("ODDRULE",)),
    "BAD_DISCOUNT+OVERFLOW": group("BAD_DISCOUNT+OVERFLOW", cases=("ODDRULE",), codes=["FIXED", "FIXED"], secs=2_000_000_000, total=3600),
    "OVERFLOW": group("OVERFLOW", code="HUGE", secs=2_000_000_000),
    # Requests are tried in tag order: the first case that fails decides.
    "BAD_DISCOUNT+AMBIGUOUS_PAYER": group("BAD_DISCOUNT+AMBIGUOUS_PAYER", cases=("GOOD", "ODDRULE", "TWO")),
    "AMBIGUOUS_PAYER+BAD_DISCOUNT": group("AMBIGUOUS_PAYER+BAD_DISCOUNT", cases=("TWO", "ODDRULE")),
}
TRANSIENT = {"NULL_PRICE", "AMBIGUOUS_PAYER", "BAD_DISCOUNT", "OVERFLOW"}


@pytest.fixture(scope="module")
def messages(spark, tables):
    rows = [*FAILING.values(), group("fine"), group("fine twice", cases=("GOOD", "GOOD"))]
    return spark.createDataFrame(rows, schemas.TIME_GROUPS)


def with_messages(tables, messages):
    return BillingTables(**{**tables.as_dict(), "time_groups": messages})


def test_first_failing_check_decides(spark, tables, messages, monkeypatch):
    delivered = messages.union(messages.where("group_id = 'NULL_PRICE'"))
    run = PostingRun(with_messages(tables, delivered), stash=Stash(spark, "test-outcomes"))
    found = {r.group_id: r for r in run.outcomes.collect()}
    for name in FAILING:
        reason = name.split("+")[0]
        status = "SUCCESS" if reason == "NO_TAGS" else "TRANSIENT_FAILURE" if reason in TRANSIENT else "PERMANENT_FAILURE"
        assert (found[name].reason, found[name].status) == (reason, status), name
    assert found["fine"].reason is None and found["fine"].status == "SUCCESS"
    assert found["BAD_WORK_CODE"].message.endswith(": FIXED, PLAIN, null")
    assert "nobody" in found["UNKNOWN_USER"].message and "GONE, LOST" in found["UNKNOWN_CASE"].message
    assert "MONEYLESS" in found["NO_CURRENCY"].message and "ann" in found["NO_RATE"].message
    failing = {r.group_id: r.failing_tag_pos for r in run.all_or_nothing.collect()}
    assert failing["BAD_DISCOUNT+AMBIGUOUS_PAYER"] == 1 and failing["AMBIGUOUS_PAYER+BAD_DISCOUNT"] == 0
    assert sorted((r.group_id, r.b_l_seq_number) for r in run.posted.collect()) == [("fine", 1), ("fine twice", 2), ("fine twice", 3)]

    monkeypatch.setattr(reports, "posting_run", lambda spark, folder: run)
    queue = {r.group_id: (r.reason, r.failing_tag_pos, r.copies) for r in reports.transient_retry_queue(spark, "").collect()}
    assert queue == {name: (name.split("+")[0], int(name == "BAD_DISCOUNT+AMBIGUOUS_PAYER"), 1 + (name == "NULL_PRICE"))
                     for name in FAILING if name.split("+")[0] in TRANSIENT}


def test_retry_posts_what_was_mended(spark, tables, messages, monkeypatch):
    monkeypatch.setattr("timebill.plans.ledger_store.COMPACT_AFTER", 2)
    store, full = LedgerStore(spark, new_run_dir(spark, "test-store")), with_messages(tables, messages)
    with pytest.raises(ValueError, match="nothing was posted"):
        store.next_retry()
    post_run(store, messages, 0, full)
    waiting = {r.group_id: r.reason for r in store.state("retry_queue").where("waiting").collect()}
    assert waiting == {name: name.split("+")[0] for name in FAILING if name.split("+")[0] in TRANSIENT}
    first = sorted(map(tuple, store.read("budget_line").collect()), key=repr)

    mended = BillingTables(**{**full.as_dict(), "discount_rules": full.discount_rules.withColumn("discount_type", F.lit(1)),
                              "price_entries": full.price_entries.withColumn("price", F.lit("80.00").cast("decimal(15,2)"))})
    found = {(r.group_id, r.tag_pos): r for r in retry_waiting(store, mended).collect()}
    assert {group for group, _ in found} == set(waiting)
    price, rule = found["NULL_PRICE", 0], found["BAD_DISCOUNT", 0]
    assert (price.first_reason, price.status, price.reason, price.b_l_amount) == ("NULL_PRICE", "SUCCESS", None, Decimal("80.00"))
    assert price.b_l_seq_number == 4  # after the three lines of the first run
    assert (rule.reason, rule.b_l_seq_number, rule.b_l_amount) == (None, 1, Decimal("45.00"))
    # Another check fails now: its case still has two payers.
    again = found["BAD_DISCOUNT+AMBIGUOUS_PAYER", 1]
    assert (again.status, again.reason, again.b_l_seq_number) == ("TRANSIENT_FAILURE", "AMBIGUOUS_PAYER", None)
    assert sorted(map(tuple, store.read("budget_line", before=1).collect()), key=repr) == first

    lines = store.read("budget_line").count()
    retry_waiting(store, mended).collect()
    assert store.read("budget_line").count() == lines == store.read("time_registration").count()
    assert {r.group_id for r in store.state("retry_queue").where("waiting").collect()} == {
        name for name in waiting if "AMBIGUOUS" in name or name == "OVERFLOW" or name == "BAD_DISCOUNT+OVERFLOW"}
    # The snapshot and the changes after it hold each key once.
    assert store.runs("case_number_snapshot") and store.state("case_number").groupBy("case_id").count().where("count > 1").count() == 0
    # Copies of posted groups change nothing, also when a run is repeated.
    for _ in range(2):
        post_run(store, messages.where("group_id like 'fine%'"), 5000, mended)
    assert store.read("budget_line").count() == lines
