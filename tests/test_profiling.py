"""Approximate profiles stay within their promised error, checked against exact brute force."""

from __future__ import annotations

import math
import tempfile

import pytest

from billflow.operators import profiling
from billflow.plans import billing, billing_sql
from tests.compare import duckdb_rows


def test_quantiles_are_values_within_rank_error(spark, sf001):
    invoices = spark.read.parquet(f"{sf001}/invoices.parquet")
    exact = {}
    for r in invoices.select("status", "amount").collect():
        exact.setdefault(r["status"], []).append(r["amount"])
    rows = profiling.amount_quantiles(invoices).collect()
    assert {r["status"] for r in rows} == set(exact)
    for r in rows:
        values = sorted(v for v in exact[r["status"]] if v is not None)
        assert r["n"] == len(values)
        if not values:
            assert r["p50"] is None and r["p99"] is None
            continue
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert got in values
            target = q * len(values)
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            slack = 0.01 * len(values) + 1
            assert lo - slack <= target <= hi + slack


def test_distinct_estimates_within_five_percent(spark, sf001):
    invoices = spark.read.parquet(f"{sf001}/invoices.parquet")
    groups = {}
    for r in invoices.select("status", "organization_id", "invoice_id").collect():
        g = groups.setdefault(r["status"], [0, set(), set()])
        g[0] += 1
        if r["organization_id"] is not None:
            g[1].add(r["organization_id"])
        g[2].add(r["invoice_id"])
    for r in profiling.distinct_estimates(invoices).collect():
        rows, orgs, ids = groups[r["status"]]
        assert r["rows"] == rows
        assert math.isclose(r["organizations_estimate"], len(orgs), rel_tol=0.05, abs_tol=0.5)
        assert math.isclose(r["invoices_estimate"], len(ids), rel_tol=0.05, abs_tol=0.5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shifts_are_near_the_exact_distance_in_one_run_or_two(spark, data_root, folder):
    invoices = spark.read.parquet(f"{data_root}/{folder}/invoices.parquet")
    exact = {row[:2]: row[2:] for row in duckdb_rows(f"{data_root}/{folder}", billing_sql.INVOICE_AMOUNT_DRIFT)[1]}
    once, twice = tempfile.mkdtemp(prefix="published-"), tempfile.mkdtemp(prefix="published-")
    rows = billing.invoice_amount_drift(spark, invoices, once).collect()
    assert {r[:2] for r in rows} == set(exact)
    for r in rows:
        n_rows, nulls, distance = exact[r[:2]]
        assert (r["rows"], r["nulls"]) == (n_rows, nulls)
        assert r["distance"] == distance is None or abs(r["distance"] - distance) < 0.003
    billing.invoice_amount_drift(spark, invoices.where("loaded_at < '2021-05-17'"), twice)
    # Rows of months that are complete aren't needed again.
    later = billing.invoice_amount_drift(spark, invoices.where("loaded_at >= '2021-05-01'"), twice).collect()
    assert sorted(later, key=str) == sorted(rows, key=str)


def test_a_planted_shift_is_reported_and_equal_months_are_not(spark):
    """Made-up loads: the same amounts in January and February, higher ones in March; no payment before March."""
    months = "timestamp(concat('2024-0', m, '-03 00:00:00')) loaded_at"
    rows = spark.range(3000).selectExpr("id % 3 + 1 m", "cast(id div 3 + if(id % 3 = 2, 300, 0) as decimal(18,2)) amount", "if(id % 3 = 2, 1, null) payment_amount")
    found = profiling.distribution_shifts(profiling.load_profiles(rows.selectExpr(months, "amount", "payment_amount"))).collect()
    assert {(r["column_name"], r["run_month"].month): (r["distance"], r["shifted"]) for r in found} == {
        ("amount", 2): (0.0, False), ("amount", 3): (pytest.approx(0.3, abs=0.002), True), ("payment_amount", 2): (None, None), ("payment_amount", 3): (None, None),
    }
