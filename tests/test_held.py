"""Tables that hold each record once: any order of batches, repeated batches, and what is written anew."""

from __future__ import annotations

import itertools
import os
import pathlib
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from billflow.plans import staged_billing, staged_resends
from billflow.sources import held
from billflow.streaming import aggregates
from tests.test_staging import write
from tests.test_streaming import invoice_rows

BATCHES = [[(1, "a", 1), (2, "a", 1), (2, "b", 3)], [(1, "b", 2), (5_000_000, "a", 1)], [(2, "c", 2), (1, "z", None)]]


def test_batches_may_come_in_any_order_and_again(spark):
    for order in itertools.permutations(range(3)):
        root = tempfile.mkdtemp(prefix="held-")
        for number, batch in enumerate(order):
            rows = spark.createDataFrame(BATCHES[batch], "id long, value string, version int")
            for _ in range(1 + (number == 1)):
                held.merge_batch(rows, root, number, "id", ["version"])
        assert sorted(map(tuple, held.read_held(spark, root).collect())) == [(1, "b", 2), (2, "b", 3), (5_000_000, "a", 1)]


def test_only_touched_parts_are_written_anew(spark):
    root = tempfile.mkdtemp(prefix="held-")
    for number, ids in enumerate([(1, 5_000_000), (5_000_001,)]):
        held.merge_batch(spark.createDataFrame([(i, 1) for i in ids], "id long, version int"), root, number, "id", ["version"])
    folders = held.recorded_folders(spark, root)
    assert "/000000000000-" in folders[0] and "/000000000001-" in folders[5]


def test_the_first_batch_is_computed_once(spark):
    """It can be a whole table, such as all invoices known before the first staged file."""
    root, computed = tempfile.mkdtemp(prefix="held-"), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(0, 3_000_000, 30_000).selectExpr("id", "1 as version").mapInArrow(count, "id long, version int")
    held.merge_batch(rows.limit(0), root, 0, "id", ["version"])
    assert held.read_held(spark, root) is None
    held.merge_batch(rows, root, 0, "id", ["version"])
    assert (held.read_held(spark, root).count(), computed.value) == (100, 100)


def test_parts_of_the_first_batch_are_known_from_its_folders(spark, monkeypatch):
    """Reading the rows just written to find their parts would be one more scan of a whole table."""
    root, ids = tempfile.mkdtemp(prefix="held-"), [-5, 1, 1, 2, 5_000_000]
    monkeypatch.setattr(held, "_parts", None)
    held.merge_batch(spark.createDataFrame([(i, None) for i in ids], "id long, version int"), root, 0, "id", ["version"])
    assert sorted(held.recorded_folders(spark, root)) == [-1, 0, 5]
    assert sorted(r["id"] for r in held.read_held(spark, root).collect()) == [-5, 1, 2, 5_000_000]


@pytest.mark.parametrize("forwards", [True, False])
def test_staged_lines_replace_held_invoices(spark, forwards):
    """The files are made up; file b names invoice 1 twice, and its resent copy changes nothing."""
    known = spark.createDataFrame(
        [(1, None, 7, "open", Decimal(10), None, "USD", None), (2, None, 7, "paid", Decimal(4), None, "USD", None)],
        "invoice_id long, transaction_id long, organization_id long, status string, amount decimal(18,2), payment_amount decimal(18,2), "
        "currency string, invoice_date date",
    )
    later = ["1,,7,paid,1.00,,USD,2024-01-01,\n", "1,,7,paid,30.00,,USD,2024-01-01,\n", ",,7,paid,5.00,,USD,2024-01-01,\n"]
    files = {"a.csv": ["1,,7,open,20.00,,USD,2024-01-01,\n", "3,,8,open,x,,USD,2024-01-01,\n"], "b.csv": later, "b_resend.csv": later}
    stage, root = tempfile.mkdtemp(prefix="stage-"), tempfile.mkdtemp(prefix="held-")
    for name in files if forwards else reversed(files):
        write(stage, name, files[name])
        report = staged_billing.staged_balance_report(spark, stage, root, known)
    assert [tuple(r)[:3] for r in report.collect()] == [(7, 0, 34)]
    report = staged_billing.staged_balance_report(spark, stage, root, known)
    assert [tuple(r)[:3] for r in report.collect()] == [(7, 0, 34)]
    refused = sorted(map(tuple, staged_billing.refused_lines(spark, root).collect()))
    assert refused == [("a.csv", 3, "amount"), ("b.csv", 4, "invoice_id"), ("b_resend.csv", 4, "invoice_id")]


def test_a_summary_has_one_file_for_each_part(spark):
    """Its tasks are not merged here, as with a table of many gigabytes."""
    root, merging = tempfile.mkdtemp(prefix="held-"), "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        rows = spark.range(0, 3_000_000, 30_000).selectExpr("id", "1 as version")
        held.merge_batch(rows, root, 0, "id", ["version"], summary=lambda kept: kept.groupBy("part", "id").count())
    finally:
        spark.conf.set(merging, before)
    assert held.read_held(spark, root, "summary").count() == 100
    assert len(list(pathlib.Path(root).glob("batches/*/summary/part=*/*.parquet"))) == 3


@pytest.mark.parametrize("forwards", [True, False])
def test_resent_invoices_are_told_from_contradictions(spark, forwards):
    """The files are made up: 1 is resent unchanged, 2 with another memo, 3 stands in one file only, x can't be loaded."""
    line = "{},,7,open,20.00,,USD,2024-01-01,{}\n".format
    files = {
        "a.csv": [line(1, ""), line(2, ""), line(3, ""), line(3, "")], "b.csv": [line(1, ""), line(2, "null"), line("x", "")],
        "c.csv": [line(1, ""), line("x", ""), line(9_000_000, ""), line("", "")], "d.csv": [line(9_000_000, ""), line("", "")],
    }
    stage, root = tempfile.mkdtemp(prefix="stage-"), tempfile.mkdtemp(prefix="resends-")
    for name in files if forwards else reversed(files):
        write(stage, name, files[name])
        staged_resends.report_resent_invoices(spark, stage, root)
    report = staged_resends.report_resent_invoices(spark, stage, root)
    assert sorted(map(tuple, report.collect())) == [(1, 3, 3, "a.csv", False), (2, 2, 2, "a.csv", True), (9_000_000, 2, 2, "c.csv", False)]


def test_live_fact_moves_changed_invoices_and_survives_a_stop(spark, monkeypatch):
    """Versions of the same made-up invoices arrive newest first; the second batch fails and is taken again."""
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="tables-")
    hour = lambda row, k: (*row[:3], ["paid", "open", None][(row[0] + k) % 3], *row[4:8], row[8].replace(minute=k))
    rows = [[hour(row, k) for row in invoice_rows(0, 30)] for k in (2, 0, 1)]
    for k, part in enumerate(rows):
        spark.createDataFrame(part, aggregates.INVOICE_SCHEMA).coalesce(1).write.parquet(f"{landing}/delivery={k}")
    merge = held.merge_batch

    def fail(rows, root, batch_id, *rest, **named):
        merge(rows, root, batch_id, *rest, **named)
        if batch_id == 1:
            raise OSError("storage went away")

    with monkeypatch.context() as broken:
        broken.setattr(held, "merge_batch", fail)
        with pytest.raises(StreamingQueryException):
            aggregates.run_until_caught_up(aggregates.current_invoice_fact_stream(spark, landing, root, 1))
    aggregates.run_until_caught_up(aggregates.current_invoice_fact_stream(spark, landing, root, 1))
    expected = aggregates.models.invoice_fact(spark.createDataFrame(rows[0], aggregates.INVOICE_SCHEMA))
    found = aggregates.current_invoice_fact(spark, root)
    assert found.schema == expected.schema
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_live_fact_merges_all_that_has_arrived_at_once(spark):
    """Merging can write the whole table anew, so it must not happen once for every thousand small files."""
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="tables-")
    spark.createDataFrame(invoice_rows(0, 1), aggregates.INVOICE_SCHEMA).coalesce(1).write.parquet(f"{landing}/first")
    (file,) = pathlib.Path(landing, "first").glob("*.parquet")
    for k in range(1001):
        os.link(file, f"{landing}/{k}.parquet")
    aggregates.run_until_caught_up(aggregates.current_invoice_fact_stream(spark, landing, root))
    assert len(os.listdir(f"{root}/invoice_fact_current/batches")) == 1
    assert aggregates.current_invoice_fact(spark, root).count() == 1


def test_live_fact_reads_only_the_columns_it_needs(spark):
    """The made-up invoices have missing values, and one comes twice."""
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="tables-")
    one, two = invoice_rows(0, 2)
    rows = [one, one, (*two[:2], None, None, None, None, *two[6:8], None)]
    spark.createDataFrame(rows, aggregates.INVOICE_SCHEMA).write.parquet(f"{landing}/first")
    query = aggregates.current_invoice_fact_stream(spark, landing, root)
    aggregates.run_until_caught_up(query)
    plan = query._jsq.streamingQuery().lastExecution().executedPlan().toString()
    assert "loaded_at" in plan and "currency" not in plan
    assert sorted(map(tuple, aggregates.current_invoice_fact(spark, root).collect()), key=str) == sorted([one[2:6], (None,) * 4], key=str)
