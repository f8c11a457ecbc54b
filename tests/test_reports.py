"""Reports against plain sums over the lines and outcomes of one posting run."""

import datetime as dt
from collections import defaultdict

import pytest

from tests.compare import duck
from timebill.operators.ledger import budget_lines
from timebill.plans import reports
from timebill.plans.posting import PostingRun
from timebill.session import Stash
from timebill.sources.tables import load_tables


@pytest.fixture(scope="module")
def run(spark, sf_small):
    return PostingRun(load_tables(spark, sf_small), stash=Stash(spark, "test-reports"))


@pytest.fixture(scope="module")
def lines(run):
    return budget_lines(run.posted, run.params, keep=("group_id", "rate_level", "rate_currency")).collect()


@pytest.fixture(scope="module")
def groups(run):
    return {r.group_id: r for r in run.checked.select("group_id", "login", "worked_hours", "activity_start", "first_posted_at").collect()}


@pytest.fixture(scope="module")
def outcomes(run):
    return run.outcomes.collect()


@pytest.fixture(scope="module")
def arrivals(sf_small):
    """The first day that every message arrived, from the raw table."""
    return dict(duck(sf_small).sql("select group_id, cast(min(posted_at) as date) from time_groups group by 1").fetchall())


@pytest.fixture(autouse=True)
def one_run(monkeypatch, run):
    monkeypatch.setattr(reports, "posting_run", lambda spark, folder: run)


def added_up(rows, key, *columns):
    """Number of rows and the sum of each column for every key; a sum of nothing but nulls is null."""
    found = defaultdict(lambda: [0, *[None] * len(columns)])
    for row in rows:
        entry = found[key(row)]
        entry[0] += 1
        for i, column in enumerate(columns, 1):
            if row[column] is not None:
                entry[i] = (entry[i] or 0) + row[column]
    return {k: tuple(v) for k, v in found.items()}


def by_key(df, keys):
    rows = [tuple(r) for r in df.collect()]
    found = {r[:keys]: r[keys:] for r in rows}
    assert len(found) == len(rows) > 0
    return found


@pytest.mark.parametrize("report, key, columns", [
    (reports.charge_per_case, lambda r: (r.case_id, r.currency_id),
     ("b_l_quantity", "b_l_org_quantity", "b_l_amount", "b_l_org_amount")),
    (reports.rate_level_mix, lambda r: (r.rate_level, r.work_code_id), ("b_l_amount",)),
    (reports.currency_exposure, lambda r: (r.currency_id, "rate" if r.rate_currency else "case"), ("b_l_amount",)),
])
def test_line_reports(spark, sf_small, lines, report, key, columns):
    assert by_key(report(spark, sf_small), 2) == added_up(lines, key, *columns)


def month_of(line):
    return line.registered_by.upper(), line.external_invoice_date.date().replace(day=1)


def test_fee_earner_hours_count_groups_not_lines(spark, sf_small, lines):
    sums = added_up(lines, month_of, "b_l_org_quantity", "b_l_quantity", "b_l_amount")
    names = defaultdict(set)
    for line in lines:
        names[month_of(line)].add(line.group_id)
    expected = {key: (len(names[key]), *values[1:]) for key, values in sums.items()}
    assert by_key(reports.fee_earner_hours_month(spark, sf_small), 2) == expected


def test_outcomes_per_day_of_first_arrival(spark, sf_small, outcomes, arrivals):
    expected = added_up(outcomes, lambda r: (arrivals[r.group_id], r.status, r.reason))
    assert by_key(reports.posting_outcome_summary(spark, sf_small), 3) == expected


def test_unbilled_time(spark, sf_small, outcomes, groups):
    failed = [{"key": (r.reason, groups[r.group_id].login), "hours": groups[r.group_id].worked_hours}
              for r in outcomes if r.status != "SUCCESS"]
    assert by_key(reports.unbilled_time_by_reason(spark, sf_small), 2) == added_up(failed, lambda r: r["key"], "hours")


def test_late_time(spark, sf_small, lines, outcomes, groups):
    net, ends = added_up(lines, lambda r: r.group_id, "b_l_amount"), {r.group_id: (r.status, r.reason) for r in outcomes}
    expected = {}
    for name, group in groups.items():
        lag = group.first_posted_at - group.activity_start if group.activity_start else dt.timedelta(0)
        if lag > dt.timedelta(days=14):
            expected[name, group.activity_start, group.first_posted_at] = (lag.days, *ends[name], net.get(name, (0, 0))[1] or 0)
    assert by_key(reports.late_time_report(spark, sf_small), 3) == expected
