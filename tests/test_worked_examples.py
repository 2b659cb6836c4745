"""Billing and forecast operators on a few rows whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from billflow.operators import forecast, forecast_history, receivables
from tests.test_forecast import ENTRY_SCHEMA

INVOICE = "invoice_id long, organization_id long, status string, amount decimal(18,2), payment_amount decimal(18,2), currency string, invoice_date date, loaded_at timestamp"
day = dt.date.fromisoformat
time = lambda text: dt.datetime.fromisoformat(text + "+00:00")


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


@pytest.fixture(scope="module")
def projects(spark):
    data = [  # 2 and 3 roll up to 1; 4 names 1 as its parent but is reported by itself
        (1, None, "integration parent", "EMEA", "EUR", D("0.8"), D(80), D(10), day("2024-12-01")),
        (2, 1, "integration child", "APAC", "USD", D(1), D(100), D(0), None),
        (3, 1, "integration child", None, "USD", D(0), D(100), None, day("2024-11-01")),
        (4, 1, "change order", "AMER", "USD", None, None, D(4), day("2024-11-15")),
    ]
    return spark.createDataFrame(
        data, "project_id long, parent_id long, project_type string, geo string, client_currency string, base_rate decimal(18,6), "
        "hourly_rate decimal(18,2), budget_hours decimal(18,2), end_date date",
    )


@pytest.fixture(scope="module")
def entries(spark):
    def entry(project, on, kind, hours, approved=None, billable=True):
        return project, day(on), kind, None, billable, approved, D(hours), None, None, None

    data = [
        entry(1, "2024-10-01", "actual", "6", True), entry(1, "2024-11-20", "forecast", "5"), entry(1, "2024-11-25", "forecast", "-3"),
        entry(2, "2024-10-02", "actual", "2", True), entry(2, "2024-10-03", "actual", "4", False), entry(3, "2024-12-01", "forecast", "8"),
        entry(4, "2024-11-01", "actual", "4", True), entry(4, "2024-11-02", "actual", "9", True, False),
    ]
    return spark.createDataFrame(data, ENTRY_SCHEMA)


def test_quarter_spine_fills_quarters_without_entries(projects, entries):
    spine = forecast.quarter_spine(projects, forecast.quarterly_totals(entries, "2024-11-15"), "2024-08-01", "2025-02-01")
    hours = [(r["project_id"], str(r["quarter_start"]), r["billable_hours"]) for r in spine.orderBy("project_id", "quarter_start").collect()]
    assert hours[:6] == [(1, "2024-08-01", 6), (1, "2024-11-01", 2), (1, "2025-02-01", 0), (2, "2024-08-01", 6), (2, "2024-11-01", 0), (2, "2025-02-01", 0)]
    assert len(hours) == 12


def test_children_roll_up_to_their_parent(projects, entries):
    """Only the children's approved hours count, and everyone's forecasts."""
    assert rows(forecast.parent_rollup(projects, entries)) == [(1, 2, 2, 10), (4, 0, 0, 0)]


def test_rates_in_usd(projects):
    assert {r["project_id"]: r["hourly_rate_usd"] for r in forecast.usd_rates(projects).collect()} == {1: pytest.approx(100), 2: 100, 3: None, 4: None}


def test_budget_progress_and_run_out(projects, entries):
    progress = {r["project_id"]: tuple(r)[2:] for r in forecast.budget_progress(projects, entries, "2024-11-15").collect()}
    assert progress == {1: (6, 0.6, 16), 2: (6, None, None), 3: (0, None, -14), 4: (4, 1.0, 0)}
    # Project 1 passes 10 hours on 20 November and is below them again five days later; 4 hours of 4 are not too many.
    assert rows(forecast_history.budget_runout(projects, entries, "2024-11-15")) == [
        (1, 10, day("2024-12-01"), day("2024-11-20"), 2, 11), (4, 4, day("2024-11-15"), None, 0, None),
    ]


def test_estimate_as_known_at_earlier_dates(spark, projects):
    known = [  # a plan of 8 hours recorded in January is worked and booked as 5 by May; another is entered late
        (1, day("2024-03-10"), "forecast", True, D(8), time("2024-01-05 10:00")), (1, day("2024-03-10"), "actual", True, D(5), time("2024-03-11 10:00")),
        (1, day("2024-03-01"), "actual", True, D(1), time("2024-05-01 00:00")), (9, day("2024-03-01"), "actual", True, D(1), time("2024-01-01 00:00")),
    ]
    entries = spark.createDataFrame(known, "project_id long, work_date date, kind string, billable boolean, hours decimal(18,2), entered_at timestamp")
    dates = [day(d) for d in ("2023-11-01", "2024-02-01", "2024-05-01", "2024-08-01")]
    assert rows(forecast_history.estimate_history(projects, entries, dates)) == [
        (dates[1], 1, 0, 8, 0.0, None), (dates[2], 1, 5, 5, 1.0, -3), (dates[3], 1, 6, 6, 1.0, 1),
    ]


def test_payments_settle_the_oldest_invoices(spark):
    day1, day2, now = day("2024-01-01"), day("2024-01-02"), time("2024-02-01 00:00")
    invoices = [  # 5 paid on the newest invoice and a credit note of 7 settle 12 of the oldest
        (3, None, "open", D(10), D(5), "USD", day2, now), (2, None, "open", D(4), None, "USD", day1, now), (1, None, "pending", D(6), None, "USD", day1, now),
        (4, None, "open", D(-7), None, "USD", day2, now), (5, None, "paid", D(9), D(9), "USD", day1, now), (6, 1, "open", D(3), D(-1), None, day1, now),
    ]
    found = receivables.match_payments(spark.createDataFrame(invoices, INVOICE))
    assert {r["invoice_id"]: (r["settled"], r["remaining"]) for r in found.collect()} == {1: (6, 0), 2: (4, 0), 3: (2, 8), 6: (0, 3)}


def test_month_ends_show_invoices_as_they_stood(spark):
    loads = [  # issued in January, paid in April; a second one is open for a day in March only
        (1, 7, "open", D(10), D(1), "USD", day("2024-01-31"), time("2024-01-31 23:59")), (1, 7, "paid", D(10), D(10), "USD", day("2024-01-31"), time("2024-04-01 00:00")),
        (2, 7, "open", D(5), None, "USD", day("2024-03-01"), time("2024-03-01 00:00")), (2, 7, "paid", D(5), None, "USD", day("2024-03-01"), time("2024-03-02 00:00")),
    ]
    found = receivables.month_end_receivables(spark.createDataFrame(loads, INVOICE), "2023-12-31", "2024-05-31")
    assert rows(found) == [
        (day("2024-01-31"), "USD", 1, 1, 9, 0, 0, 0, 9), (day("2024-02-29"), "USD", 1, 1, 9, 0, 0, 0, 9), (day("2024-03-31"), "USD", 1, 1, 0, 9, 0, 0, 9),
    ]


def test_month_end_amounts_are_not_kept_per_organization(spark):
    """A row of sums for each organization and month would hold every amount, and take memory for it."""
    empty = spark.createDataFrame([], INVOICE)
    plan = receivables.month_end_receivables(empty, "2023-12-31", "2024-05-31")._jdf.queryExecution().optimizedPlan().toString()
    (sums,) = [line for line in plan.splitlines() if "Aggregate [organization_id" in line]
    assert sums.count("sum(") == 1


def test_late_invoices_are_expected_as_in_earlier_months(spark):
    """Of January's 4 invoices 2 came a month late, so February's 3 so far are expected to become 6."""
    loads = [(i, 7, "open", D(1), None, "USD", day("2024-01-10"), time(f"2024-0{1 + i % 2}-20 00:00")) for i in range(4)]
    loads += [(10 + i, 7, "open", D(1), None, "USD", day("2024-02-10"), time("2024-02-20 00:00")) for i in range(3)]
    loads += [(10, 7, "paid", D(1), None, "USD", day("2024-02-10"), time("2024-02-25 00:00")), (99, 7, "open", D(1), None, "USD", day("2024-02-11"), time("2024-03-01 00:00"))]
    found = receivables.expected_invoices(spark.createDataFrame(loads, INVOICE), "2024-03-01")
    assert rows(found) == [(day("2024-01-01"), 4, 4.0, 1.0), (day("2024-02-01"), 3, 6.0, 0.5)]
