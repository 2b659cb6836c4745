"""Plan properties that matter at scale: pushdown, pruning, no Python in the hot path."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from billflow.plans import billing, forecast


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_date_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(billing.date_range_filter(spark, sf0001))
    assert "PushedFilters: [IsNotNull(loaded_at), GreaterThanOrEqual(loaded_at" in text


def test_fact_reads_only_needed_columns(spark, sf0001):
    text = plan_text(billing.invoice_fact(spark, sf0001))
    assert "ReadSchema: struct<organization_id:bigint,status:string,amount:decimal(18,2),payment_amount:decimal(18,2)>" in text


def test_wide_forecast_prunes_entries_by_date(spark, sf0001):
    text = plan_text(forecast.forecast_wide(spark, sf0001))
    assert "GreaterThanOrEqual(work_date,2024-08-01)" in text


def test_checks_share_one_scan_of_the_invoices(spark, sf0001):
    text = plan_text(billing.check_suite(spark, sf0001))
    assert "invoices.parquet" not in text and "billing-rollup" in text


def test_percent_complete_reads_entries_once(spark, sf0001):
    text = plan_text(forecast.forecast_percent_complete(spark, sf0001))
    assert len([line for line in text.splitlines() if line.startswith("Location") and "project_entries" in line]) == 1


@pytest.mark.parametrize(
    "job",
    [billing.invoice_fact, billing.organization_dimension, billing.balance_report, billing.organization_invoice_join,
     forecast.forecast_quarterly_totals, forecast.forecast_percent_complete, forecast.forecast_geo_quarterly_usd,
     forecast.project_forecast_report],
)
def test_no_python_udf_in_plan(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text
