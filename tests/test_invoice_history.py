"""The invoice history on hand-worked loads, in one run, several, and repeated ones."""

from __future__ import annotations

import tempfile

from billflow.operators.history import next_versions
from billflow.plans.invoice_history import record_invoice_loads

LOADS = [  # invoice, status, payment, day of load
    (1, "open", None, 1), (1, "open", None, 1), (1, "open", None, 2), (2, "paid", 5, 1),
    (1, "paid", 7, 3), (1, "open", None, 4), (1, "open", None, 5), (3, None, None, 5),
]
HISTORY = {(1, "open", None, 1, 3), (1, "paid", 7, 3, 4), (1, "open", None, 4, None), (2, "paid", 5, 1, None), (3, None, None, 5, None)}


def test_history_is_the_same_however_loads_are_split(spark):
    table = spark.createDataFrame(LOADS, "invoice_id long, status string, payment_amount int, day int").selectExpr(
        "invoice_id", "status", "payment_amount", "timestamp_seconds(day * 86400) loaded_at"
    )
    for runs in ([(1, 5)], [(1, 2), (3, 4), (3, 4), (5, 5)], [(1, 1), (2, 2), (3, 5), (1, 1), (1, 5)]):
        root = tempfile.mkdtemp(prefix="history-")
        for first, last in runs:
            history = record_invoice_loads(spark, table.where(f"unix_seconds(loaded_at) / 86400 between {first} and {last}"), root)
        days = history.selectExpr("invoice_id", "status", "payment_amount", *(f"cast(unix_seconds({c}) / 86400 as int) {c}" for c in ("valid_from", "valid_to")))
        rows = [tuple(r) for r in days.collect()]
        assert len(rows) == len(HISTORY) and set(rows) == HISTORY


def test_missing_ids_and_times_and_runs_without_loads(spark):
    """Made-up loads: those without an id are versions of one record, and one without a time of load begins its invoice's history."""
    loads = [(None, "open", 1), (None, "paid", 2), (None, "paid", 2), (1, None, None), (1, None, 3), (2, "open", None), (3, "open", 1), (3, None, 2)]
    table = spark.createDataFrame(loads, "invoice_id long, status string, day int").selectExpr(
        "invoice_id", "status", "timestamp_seconds(day * 86400) loaded_at"
    )
    expected = [(None, "open", 1, 2), (None, "paid", 2, None), (1, None, None, None), (2, "open", None, None), (3, "open", 1, 2), (3, None, 2, None)]
    root = tempfile.mkdtemp(prefix="history-")
    assert record_invoice_loads(spark, table.limit(0), root).collect() == []
    for part in (table, table.limit(0), table):
        history = record_invoice_loads(spark, part, root)
        days = history.selectExpr("invoice_id", "status", *(f"cast(unix_seconds({c}) / 86400 as int) {c}" for c in ("valid_from", "valid_to")))
        assert sorted(map(tuple, days.collect()), key=str) == sorted(expected, key=str)


def test_loads_are_sorted_once(spark):
    loads = spark.range(3).selectExpr("id invoice_id", "'open' status", "timestamp_seconds(id) loaded_at")
    latest = loads.selectExpr("invoice_id", "status", "loaded_at valid_from", "loaded_at last_load")
    versions = next_versions(latest, loads, "invoice_id", "loaded_at")
    assert versions._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1


def test_latest_versions_of_earlier_runs_are_skipped(spark):
    """Each run writes the latest version of every invoice, so reading them all again would take longer with every run."""
    root, size = tempfile.mkdtemp(prefix="history-"), 100_000
    for run, ids in enumerate([size, 10, 10, 10]):
        loads = spark.range(ids).selectExpr("id invoice_id", f"'state {run}' status", f"timestamp_seconds({run}) loaded_at")
        history = record_invoice_loads(spark, loads, root)
    plan = history._jdf.queryExecution().executedPlan()
    assert plan.executeCollect() is not None
    scans = plan.collectLeaves()
    read = sum(scans.apply(i).metrics().apply("numOutputRows").value() for i in range(scans.size()))
    assert history.count() == size + 30 and read < 2 * size
