"""Billing jobs over a folder of raw tables.

Each job takes a Spark session and the folder holding the raw Parquet tables and
returns a DataFrame. Jobs that write (views, published tables, check history) use
a fresh folder under the session's shared checkpoint folder unless given one.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.functions.dates import as_date, in_date_range
from billflow.operators import balance, checks, models, profiling, receivables
from billflow.plans import publish
from billflow.session import lasting_dir, new_run_dir, work_root
from billflow.sources.catalog import table_pattern_scan as scan_by_pattern
from billflow.sources.extract import sql_extract as run_sql
from billflow.sources.tables import ensure_database, read_table, register_tables

DEFAULT_AS_OF = dt.date(2025, 1, 1)
PERIOD_START = dt.date(2024, 1, 1)
PERIOD_END = dt.date(2024, 12, 31)

log = logging.getLogger(__name__)


def log_alert(message: str) -> None:
    """Default alert channel: the application log."""
    log.warning(message)


def _invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoices")


def _organizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "organizations")


# --- scans and models ---------------------------------------------------------


def source_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw invoice row exactly as stored."""
    return _invoices(spark, tables_dir)


def date_range_filter(
    spark: SparkSession,
    tables_dir: str,
    column: str = "loaded_at",
    start="2024-01-01",
    end="2024-01-31",
) -> DataFrame:
    """Raw invoices whose ``column`` lies in [start, end]; the filter reaches the Parquet scan."""
    invoices = _invoices(spark, tables_dir)
    return invoices.where(in_date_range(invoices, column, start, end))


def invoice_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount and payment amount per organization and status."""
    return models.invoice_fact(_invoices(spark, tables_dir))


def invoice_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each invoice once, as of its latest load."""
    return models.latest_invoice_versions(_invoices(spark, tables_dir))


def invoice_fact_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount and payment amount per organization and status over the latest version of each invoice.

    Unlike the invoice fact, a reloaded invoice counts once, under its current status.
    """
    return models.invoice_fact(invoice_current(spark, tables_dir))


def receivables_aging(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unpaid amounts per organization and currency by age, each invoice as of its latest load."""
    return models.receivables_aging(invoice_current(spark, tables_dir), as_date(as_of))


def payment_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpaid invoices with what all payments and credit notes of their organization settle, the oldest first."""
    return receivables.match_payments(invoice_current(spark, tables_dir))


def receivables_month_ends(spark: SparkSession, tables_dir: str, first="2019-01-31", last="2024-12-31") -> DataFrame:
    """What was owed per currency at past month ends, by invoice age, as the invoices stood then."""
    return receivables.month_end_receivables(_invoices(spark, tables_dir), first, last)


def invoices_to_come(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per issue month, invoices arrived so far and how many to expect once late deliveries are in."""
    return receivables.expected_invoices(_invoices(spark, tables_dir), as_of)


def invoice_fact_by_period(
    spark: SparkSession, tables_dir: str, start=PERIOD_START, end=PERIOD_END
) -> DataFrame:
    """The invoice fact over invoices issued within [start, end]."""
    invoices = _invoices(spark, tables_dir)
    return models.invoice_fact(invoices.where(in_date_range(invoices, "invoice_date", start, end)))


def organization_invoice_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organization rows left-joined to their invoice rows."""
    return models.organization_invoice_join(_organizations(spark, tables_dir), _invoices(spark, tables_dir))


def organization_dimension(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Organization dimension with fanned-out counts and recency as date minus ``as_of``."""
    counts = models.invoice_counts(_invoices(spark, tables_dir))
    return models.organization_dimension(_organizations(spark, tables_dir), counts, as_of)


def organization_dimension_elapsed(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Organization dimension with recency as elapsed days since first and latest last payment."""
    counts = models.invoice_counts(_invoices(spark, tables_dir))
    return models.organization_dimension(_organizations(spark, tables_dir), counts, as_of, elapsed=True)


def organization_dimension_distinct(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Organization dimension whose counts are not multiplied by repeated organization rows."""
    counts = models.invoice_counts(_invoices(spark, tables_dir))
    return models.organization_dimension(_organizations(spark, tables_dir), counts, as_of, fan_out=False)


def payment_recency(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per organization: earliest first and earliest last payment date minus ``as_of``."""
    return models.payment_recency(_organizations(spark, tables_dir), as_of)


# --- balance ------------------------------------------------------------------


def balance_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per organization, positive-side and negative-side invoice totals.

    Summed straight from the raw invoices in one aggregation; this equals summing
    the invoice fact, and saves the second shuffle.
    """
    return balance.balance_totals(_invoices(spark, tables_dir))


def balance_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each balance side over the other, 0 for a zero divisor."""
    return balance.balance_ratios(balance_totals(spark, tables_dir))


def balance_report(spark: SparkSession, tables_dir: str, threshold=balance.DEFAULT_THRESHOLD) -> DataFrame:
    """Balance totals, net change and significant-change label per organization."""
    return balance.balance_report(balance_totals(spark, tables_dir), threshold)


PREVIOUS_RUN = dt.datetime(2024, 12, 1, 8, tzinfo=dt.timezone.utc)
CURRENT_RUN = dt.datetime(2025, 1, 1, 8, tzinfo=dt.timezone.utc)


def balance_change_between_runs(spark: SparkSession, tables_dir: str, previous=PREVIOUS_RUN, current=CURRENT_RUN) -> DataFrame:
    """Organizations whose balance moved by more than half between two runs."""
    return balance.balance_changes(_invoices(spark, tables_dir), previous, current)


def balance_report_by_period(
    spark: SparkSession,
    tables_dir: str,
    start=PERIOD_START,
    end=PERIOD_END,
    threshold=balance.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Balance report over invoices issued within [start, end]."""
    invoices = _invoices(spark, tables_dir)
    in_period = invoices.where(in_date_range(invoices, "invoice_date", start, end))
    return balance.balance_report(balance.balance_totals(in_period), threshold)


def balance_alerts(
    spark: SparkSession,
    tables_dir: str,
    threshold=balance.DEFAULT_THRESHOLD,
    notify: Callable[[str], None] | None = log_alert,
) -> DataFrame:
    """Labelled organizations of the balance report; sends one alert when there are any.

    When alerting, the rows are checkpointed to the shared folder once, so counting
    them for the message and returning them do not compute the report twice.
    """
    alerts = balance.balance_alerts(balance_report(spark, tables_dir, threshold))
    if notify is not None:
        work_root(spark)
        alerts = alerts.checkpoint()
        flagged = alerts.count()
        if flagged:
            notify(f"{flagged} organizations show a significant balance change")
    return alerts


def balance_validation(
    spark: SparkSession,
    tables_dir: str,
    threshold=balance.DEFAULT_THRESHOLD,
    notify: Callable[[str], None] | None = log_alert,
) -> DataFrame:
    """One summary row of the balance report; one alert when the report has any row.

    The validation never blocks publishing.
    """
    return _validate(spark, balance_report(spark, tables_dir, threshold), notify)


SUMMARY_SCHEMA = "organizations_reported bigint, decreases bigint, increases bigint, unlabelled bigint, alert boolean"


def _validate(spark: SparkSession, report: DataFrame, notify: Callable[[str], None] | None) -> DataFrame:
    summary = balance.balance_summary(report).first()
    if notify is not None and summary["alert"]:
        notify(
            f"Balance report: {summary['decreases']} significant decreases, "
            f"{summary['increases']} significant increases over {summary['organizations_reported']} organizations"
        )
    return spark.createDataFrame([tuple(summary)], SUMMARY_SCHEMA)


# --- checks -------------------------------------------------------------------


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice fact rows with a NULL organization."""
    return checks.not_null(invoice_fact(spark, tables_dir), "organization_id")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organizations appearing on more than one invoice fact row."""
    return checks.unique(invoice_fact(spark, tables_dir), "organization_id")


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice fact statuses outside the nine accepted values."""
    return checks.accepted_values(invoice_fact(spark, tables_dir), "status")


def check_not_less_than_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw invoices with a negative amount (a warning, not an error)."""
    return checks.not_less_than_zero(_invoices(spark, tables_dir), "amount", "invoice_id")


def check_date_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of staged invoice dates that are not real ``YYYY-MM-DD`` dates."""
    return checks.date_format(read_table(spark, tables_dir, "invoice_landing"), "invoice_date")


# Two upper-case letters, the shape of an ISO country code.
COUNTRY_CODE_TEXT = r"\A[A-Z]{2}\z"


def check_country_code_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organization country codes that are not two upper-case letters, with their row counts."""
    return checks.pattern_mismatch(_organizations(spark, tables_dir), "legal_entity_country_code", COUNTRY_CODE_TEXT)


def late_invoice_loads(spark: SparkSession, tables_dir: str, min_days: int = 20) -> DataFrame:
    """Per organization and issue month: invoices loaded ``min_days`` or more after issue."""
    return models.late_invoice_loads(_invoices(spark, tables_dir), min_days)


def billing_models(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The two transform-layer models under their published names.

    Invoices are scanned once, into a written roll-up per organization and status that both models derive from.
    """
    folder = new_run_dir(spark, "billing-rollup")
    models.billing_rollup(_invoices(spark, tables_dir)).write.parquet(folder)
    rollup = spark.read.parquet(folder)
    return {
        "invoices": models.fact_from_rollup(rollup),
        "organizations": models.organization_dimension(
            _organizations(spark, tables_dir), models.counts_from_rollup(rollup), as_of
        ),
    }


def check_suite(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The five declared column checks, one summary row each, on models built from one scan of the invoices."""
    return checks.run_checks(billing_models(spark, tables_dir, as_of), checks.declared_billing_checks())


# --- profiles -----------------------------------------------------------------


def invoice_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per status."""
    return profiling.amount_quantiles(_invoices(spark, tables_dir))


def invoice_distinct_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct organizations and invoice ids per status, with exact row counts."""
    return profiling.distinct_estimates(_invoices(spark, tables_dir))


# --- views, extracts and catalog scans ---------------------------------------

FACT_VIEW_SQL = """
SELECT organization_id, status, SUM(amount) AS amount, SUM(payment_amount) AS payment_amount
FROM {raw}.invoices
GROUP BY organization_id, status
"""


def register_fact_view(spark: SparkSession, tables_dir: str, raw: str = "raw", transform: str = "transform") -> str:
    """Register the invoice fact as the view ``{transform}.invoices`` over ``{raw}.invoices``.

    The view stores no rows: every read recomputes it from the raw files, so rows
    added to the raw table show up on the next read.
    """
    register_tables(spark, tables_dir, ("invoices",), database=raw)
    ensure_database(spark, transform)
    spark.sql(f"CREATE OR REPLACE VIEW {transform}.invoices AS {FACT_VIEW_SQL.format(raw=raw)}")
    return f"{transform}.invoices"


def model_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A read of the invoice fact through its transform-layer view."""
    return spark.table(register_fact_view(spark, tables_dir))


STATUS_CURRENCY_SUMMARY_SQL = """
SELECT status, currency, COUNT(*) AS invoice_rows, COUNT(DISTINCT invoice_id) AS invoices,
       SUM(amount) AS amount, SUM(payment_amount) AS payment_amount
FROM invoices
GROUP BY status, currency
"""


def sql_extract(spark: SparkSession, tables_dir: str, query: str | None = None, query_file: str | None = None) -> DataFrame:
    """Rows of a SQL text or file over the raw tables, registered as temporary views.

    Without a query it summarises invoices per status and currency.
    """
    register_tables(spark, tables_dir)
    return run_sql(spark, query=query or STATUS_CURRENCY_SUMMARY_SQL, query_file=query_file)


def table_pattern_scan(
    spark: SparkSession,
    tables_dir: str,
    pattern: str = "PROJECT%",
    exclude: str = "",
    database: str = "raw",
) -> DataFrame:
    """Rows of every raw table whose name matches ``pattern`` (SQL LIKE, any case), tagged."""
    register_tables(spark, tables_dir, database=database)
    return scan_by_pattern(spark, database, pattern, exclude)


# --- publishing ---------------------------------------------------------------


def publish_invoices(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replace the published invoices table with the invoice fact; return it read back."""
    root = root or lasting_dir(spark, "published")
    return publish.publish_table(spark, invoice_fact(spark, tables_dir), root, "invoices")


def publish_organizations(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Replace the published organizations table with the dimension at ``as_of``."""
    root = root or lasting_dir(spark, "published")
    return publish.publish_table(spark, organization_dimension(spark, tables_dir, as_of), root, "organizations")


def gated_publish(
    spark: SparkSession,
    tables_dir: str,
    as_of=DEFAULT_AS_OF,
    root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write, check and publish both billing models; one row per gating check."""
    root = root or lasting_dir(spark, "published")
    return publish.gated_publish(
        spark, billing_models(spark, tables_dir, as_of), checks.publish_billing_checks(), root, database
    )


def check_history_path(root: str) -> str:
    """The one table, beside the published ones, to which every run appends its check results."""
    return f"{root}/_check_history"


def check_history(
    spark: SparkSession,
    tables_dir: str,
    run_id: str | None = None,
    run_at: dt.datetime | None = None,
    as_of=DEFAULT_AS_OF,
    history_path: str | None = None,
) -> DataFrame:
    """Append this run's five declared check results to the check history; return them."""
    day = as_date(as_of)
    run_at = run_at or dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    run_id = run_id or f"checks-{day.isoformat()}"
    history_path = history_path or check_history_path(lasting_dir(spark, "published"))
    results = check_suite(spark, tables_dir, as_of)
    return publish.append_check_history(results, history_path, run_id, run_at)


def invoice_amount_drift(spark: SparkSession, invoices: DataFrame, root: str | None = None) -> DataFrame:
    """Shifts in the distribution of invoice and payment amounts from one month's loads to the next.

    ``invoices`` holds at least what was loaded since the last run. Each month's profile is kept beside the check history in
    ``root``, and months are compared by their profiles.
    """
    path = f"{root or lasting_dir(spark, 'published')}/_load_profiles"
    return profiling.distribution_shifts(publish.record_load_profiles(spark, invoices, path))


def daily_billing_refresh(
    spark: SparkSession,
    tables_dir: str,
    as_of=DEFAULT_AS_OF,
    root: str | None = None,
    database: str | None = None,
    notify: Callable[[str], None] | None = log_alert,
) -> DataFrame:
    """The daily run, returning one row: build, check, validate balances, publish when clean.

    Both models are built once and written as new versions; the gating checks run
    on the written files; the balance validation alerts but never blocks; both
    tables switch together only when no error check fails; the results of all
    checks are appended to the check history.
    """
    day = as_date(as_of)
    root = root or lasting_dir(spark, "published")
    version = publish.new_version()
    gating = checks.publish_billing_checks()
    declared = checks.declared_billing_checks()
    every_check = gating + [c for c in declared if c.name not in {g.name for g in gating}]
    results = publish.gated_publish(
        spark,
        billing_models(spark, tables_dir, day),
        every_check,
        root,
        database,
        version,
        gating=[c.name for c in gating],
    )
    written = {
        name: spark.read.parquet(publish.version_path(root, name, version)) for name in ("invoices", "organizations")
    }
    run_at = dt.datetime.now(dt.timezone.utc)
    publish.append_check_history(
        results.drop("published"),
        check_history_path(root),
        f"daily-{version}",
        run_at,
    )
    report = balance.balance_report(balance.balance_totals(written["invoices"]))
    validation = _validate(spark, report, notify).first()
    gate = results.where(F.col("check_name").isin(*[c.name for c in gating]))
    outcome = gate.agg(
        F.count_if(F.col("status") == "fail").alias("failed_error_checks"),
        F.count_if(F.col("status") == "warn").alias("warned_checks"),
        F.bool_and("published").alias("published"),
    ).first()
    counts = {name: df.count() for name, df in written.items()}
    row = (
        day,
        counts["invoices"],
        counts["organizations"],
        outcome["failed_error_checks"],
        outcome["warned_checks"],
        bool(validation["alert"]),
        bool(outcome["published"]),
    )
    schema = (
        "run_date date, fact_rows bigint, dimension_rows bigint, failed_error_checks bigint, "
        "warned_checks bigint, balance_alert boolean, published boolean"
    )
    return spark.createDataFrame([row], schema)
