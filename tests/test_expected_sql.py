"""Each billing and forecast job equals its expected-result SQL on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from billflow.plans import billing, billing_sql, forecast, forecast_sql, quarantine
from tests.compare import assert_same_rows

CASES = {
    "source_scan": (billing.source_scan, billing_sql.SOURCE_SCAN),
    "date_range_filter": (billing.date_range_filter, billing_sql.DATE_RANGE_FILTER),
    "invoice_fact": (billing.invoice_fact, billing_sql.INVOICE_FACT),
    "invoice_fact_by_period": (billing.invoice_fact_by_period, billing_sql.INVOICE_FACT_BY_PERIOD),
    "invoice_current": (billing.invoice_current, billing_sql.INVOICE_CURRENT),
    "invoice_fact_current": (billing.invoice_fact_current, billing_sql.INVOICE_FACT_CURRENT),
    "organization_invoice_join": (billing.organization_invoice_join, billing_sql.ORGANIZATION_INVOICE_JOIN),
    "organization_dimension": (billing.organization_dimension, billing_sql.ORGANIZATION_DIMENSION),
    "organization_dimension_elapsed": (
        billing.organization_dimension_elapsed,
        billing_sql.ORGANIZATION_DIMENSION_ELAPSED,
    ),
    "organization_dimension_distinct": (
        billing.organization_dimension_distinct,
        billing_sql.ORGANIZATION_DIMENSION_DISTINCT,
    ),
    "payment_recency": (billing.payment_recency, billing_sql.PAYMENT_RECENCY),
    "balance_totals": (billing.balance_totals, billing_sql.BALANCE_TOTALS),
    "balance_ratios": (billing.balance_ratios, billing_sql.BALANCE_RATIOS),
    "balance_report": (billing.balance_report, billing_sql.BALANCE_REPORT),
    "balance_report_by_period": (billing.balance_report_by_period, billing_sql.BALANCE_REPORT_BY_PERIOD),
    "balance_alerts": (billing.balance_alerts, billing_sql.BALANCE_ALERTS),
    "balance_validation": (billing.balance_validation, billing_sql.BALANCE_VALIDATION),
    "check_not_null": (billing.check_not_null, billing_sql.CHECK_NOT_NULL),
    "check_unique": (billing.check_unique, billing_sql.CHECK_UNIQUE),
    "check_accepted_values": (billing.check_accepted_values, billing_sql.CHECK_ACCEPTED_VALUES),
    "check_not_less_than_zero": (billing.check_not_less_than_zero, billing_sql.CHECK_NOT_LESS_THAN_ZERO),
    "check_date_format": (billing.check_date_format, billing_sql.CHECK_DATE_FORMAT),
    "check_country_code_format": (billing.check_country_code_format, billing_sql.CHECK_COUNTRY_CODE_FORMAT),
    "receivables_aging": (billing.receivables_aging, billing_sql.RECEIVABLES_AGING),
    "invoices_to_come": (billing.invoices_to_come, billing_sql.INVOICES_TO_COME),
    "receivables_month_ends": (billing.receivables_month_ends, billing_sql.RECEIVABLES_MONTH_ENDS),
    "payment_matching": (billing.payment_matching, billing_sql.PAYMENT_MATCHING),
    "project_record_checks": (forecast.project_record_checks, forecast_sql.PROJECT_RECORD_CHECKS),
    "late_invoice_loads": (billing.late_invoice_loads, billing_sql.LATE_INVOICE_LOADS),
    "check_suite": (billing.check_suite, billing_sql.CHECK_SUITE),
    "gated_publish": (billing.gated_publish, billing_sql.GATED_PUBLISH),
    "quarantined_publish": (quarantine.quarantined_publish, billing_sql.QUARANTINED_PUBLISH),
    "check_history": (billing.check_history, billing_sql.CHECK_HISTORY),
    "daily_billing_refresh": (billing.daily_billing_refresh, billing_sql.DAILY_BILLING_REFRESH),
    "model_view": (billing.model_view, billing_sql.INVOICE_FACT),
    "publish_invoices": (billing.publish_invoices, billing_sql.INVOICE_FACT),
    "publish_organizations": (billing.publish_organizations, billing_sql.ORGANIZATION_DIMENSION),
    "sql_extract": (billing.sql_extract, billing_sql.STATUS_CURRENCY_SUMMARY),
    "table_pattern_scan": (billing.table_pattern_scan, billing_sql.TABLE_PATTERN_SCAN),
    "forecast_quarterly_totals": (forecast.forecast_quarterly_totals, forecast_sql.FORECAST_QUARTERLY_TOTALS),
    "forecast_quarter_spine": (forecast.forecast_quarter_spine, forecast_sql.FORECAST_QUARTER_SPINE),
    "forecast_eac": (forecast.forecast_eac, forecast_sql.FORECAST_EAC),
    "project_budget_runout": (forecast.project_budget_runout, forecast_sql.PROJECT_BUDGET_RUNOUT),
    "forecast_eac_history": (forecast.forecast_eac_history, forecast_sql.FORECAST_EAC_HISTORY),
    "forecast_running_totals": (forecast.forecast_running_totals, forecast_sql.FORECAST_RUNNING_TOTALS),
    "forecast_percent_complete": (forecast.forecast_percent_complete, forecast_sql.FORECAST_PERCENT_COMPLETE),
    "check_not_greater_than_one": (forecast.check_not_greater_than_one, forecast_sql.CHECK_NOT_GREATER_THAN_ONE),
    "check_sum_matches": (forecast.check_sum_matches, forecast_sql.CHECK_SUM_MATCHES),
    "forecast_parent_attributes": (forecast.forecast_parent_attributes, forecast_sql.FORECAST_PARENT_ATTRIBUTES),
    "forecast_parent_rollup": (forecast.forecast_parent_rollup, forecast_sql.FORECAST_PARENT_ROLLUP),
    "forecast_parent_completion": (forecast.forecast_parent_completion, forecast_sql.FORECAST_PARENT_COMPLETION),
    "forecast_revenue_outlook": (forecast.forecast_revenue_outlook, forecast_sql.FORECAST_REVENUE_OUTLOOK),
    "balance_change_between_runs": (billing.balance_change_between_runs, billing_sql.BALANCE_CHANGE_BETWEEN_RUNS),
    "forecast_usd_rates": (forecast.forecast_usd_rates, forecast_sql.FORECAST_USD_RATES),
    "forecast_budget_progress": (forecast.forecast_budget_progress, forecast_sql.FORECAST_BUDGET_PROGRESS),
    "forecast_wide": (forecast.forecast_wide, forecast_sql.FORECAST_WIDE),
    "forecast_long": (forecast.forecast_long, forecast_sql.FORECAST_LONG),
    "forecast_geo_quarterly_usd": (forecast.forecast_geo_quarterly_usd, forecast_sql.FORECAST_GEO_QUARTERLY_USD),
    "project_hierarchy_roots": (forecast.project_hierarchy_roots, forecast_sql.PROJECT_HIERARCHY_ROOTS),
    "forecast_rollup_multilevel": (forecast.forecast_rollup_multilevel, forecast_sql.FORECAST_ROLLUP_MULTILEVEL),
    "forecast_check_suite": (forecast.forecast_check_suite, forecast_sql.FORECAST_CHECK_SUITE),
    "forecast_gated_publish": (forecast.forecast_gated_publish, forecast_sql.FORECAST_GATED_PUBLISH),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    tables_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
