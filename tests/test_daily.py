"""The daily run publishes clean data, and a later run on dirty data leaves the published tables alone."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from billflow.operators import checks
from billflow.operators.checks import ACCEPTED_STATUSES
from billflow.plans import billing, publish, quarantine


def clean_tables(spark, source: str) -> str:
    """A copy of the billing tables without NULL keys, unknown statuses or conflicting organizations."""
    out = tempfile.mkdtemp(prefix="clean-")
    invoices = spark.read.parquet(f"{source}/invoices.parquet")
    invoices.where(F.col("organization_id").isNotNull() & F.col("status").isin(*ACCEPTED_STATUSES)).write.parquet(
        os.path.join(out, "invoices.parquet")
    )
    orgs = spark.read.parquet(f"{source}/organizations.parquet")
    single = orgs.groupBy("organization_id").agg(
        F.min_by(F.struct(*[c for c in orgs.columns if c != "organization_id"]), F.col("created_date")).alias("o")
    )
    single.select("organization_id", "o.*").select(*orgs.columns).write.parquet(
        os.path.join(out, "organizations.parquet")
    )
    return out


def test_clean_run_publishes_and_dirty_run_is_blocked(spark, sf0001):
    root = tempfile.mkdtemp(prefix="published-")
    alerts = []
    clean = clean_tables(spark, sf0001)
    first = billing.daily_billing_refresh(spark, clean, root=root, notify=alerts.append).first()
    assert first["published"] is True and first["failed_error_checks"] == 0
    assert first["balance_alert"] is True and len(alerts) == 1
    published_fact = publish.read_published(spark, root, "invoices")
    assert published_fact.count() == first["fact_rows"]

    second = billing.daily_billing_refresh(spark, sf0001, root=root, notify=alerts.append).first()
    assert second["published"] is False and second["failed_error_checks"] > 0
    assert publish.read_published(spark, root, "invoices").count() == first["fact_rows"]
    assert publish.read_published(spark, root, "organizations").count() == first["dimension_rows"]
    history = spark.read.parquet(f"{root}/_check_history")
    names = {c.name for c in checks.publish_billing_checks() + checks.declared_billing_checks()}
    assert history.count() == 2 * len(names)
    assert {r["check_name"] for r in history.select("check_name").distinct().collect()} == names
    assert history.select("run_id").distinct().count() == 2


def test_check_runs_and_daily_runs_share_a_history(spark, sf0001):
    root = billing.lasting_dir(spark, "published")
    daily = lambda: spark.read.parquet(billing.check_history_path(root)).where("run_id like 'daily-%'").select("run_id").distinct().count()
    billing.check_history(spark, sf0001, run_id="checks-of-this-test")
    before = daily()
    billing.daily_billing_refresh(spark, sf0001, notify=None)
    assert daily() == before + 1
    assert spark.read.parquet(billing.check_history_path(root)).where("run_id = 'checks-of-this-test'").count() >= 5


def test_quarantine_lets_dirty_data_through_and_keeps_what_it_sets_aside(spark, sf0001):
    root = tempfile.mkdtemp(prefix="published-")
    runs = [quarantine.quarantined_publish(spark, sf0001, root=root).collect() for _ in range(2)]
    assert runs[0] == runs[1]
    tables = {name: publish.read_published(spark, root, name) for name in ("invoices", "organizations", "set_aside_invoices", "set_aside_organizations")}
    assert {r["status"] for r in checks.run_checks(tables, checks.publish_billing_checks()).collect()} == {"pass"}
    for table in ("invoices", "organizations"):
        rows = {r["reason"]: r["source_rows"] for r in runs[0] if r["model"] == table}
        assert sum(rows.values()) == spark.read.parquet(f"{sf0001}/{table}.parquet").count()
        assert sum(rows.values()) - rows["accepted"] == tables[f"set_aside_{table}"].count() > 0
