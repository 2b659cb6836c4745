"""Staged CSV loads: conversion, incremental runs, resends, refresh, quarantine and audit.

The staged lines below, bad ones included, are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import gzip
import os
import pathlib
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billflow.sources import staging

HEADER = "invoice_id,transaction_id,organization_id,status,amount,payment_amount,currency,invoice_date,memo\n"


def write(stage: str, name: str, lines: list[str]) -> None:
    path = os.path.join(stage, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HEADER + "".join(lines))


GOOD = [
    '1,10,100,paid,12.50,12.5,USD,2024-01-02,\n',
    '2,,100," open ",-3,,EUR,2024-02-29,"quoted, with ""quotes""\nand a line break"\n',
]
BAD = [
    'INV-3,11,100,paid,1,1,USD,2024-01-03,\n',
    '4,12,101,paid,"1,000.00",,USD,2024-01-04,\n',
    '5,13,101,paid,7,7,USD,2024-02-30,\n',
    '6,14,101,paid,7, 7,USD,2024-01-05,\n',
]


def test_scan_converts_strictly_and_numbers_lines(spark):
    stage = tempfile.mkdtemp(prefix="stage-")
    write(stage, "landing/dt=2024-01-02/a.csv", GOOD + BAD)
    rows = {r["line_no"]: r for r in staging.stage_scan(spark, stage).collect()}
    assert sorted(rows) == [2, 3, 4, 5, 6, 7]
    first, second = rows[2], rows[3]
    assert first["file_name"] == "landing/dt=2024-01-02/a.csv"
    assert (first["invoice_id"], first["amount"], first["payment_amount"]) == (1, Decimal("12.50"), Decimal("12.50"))
    assert first["invoice_date"] == dt.date(2024, 1, 2) and first["memo"] is None
    assert second["transaction_id"] is None and second["status"] == " open "
    assert second["memo"] == 'quoted, with "quotes"\nand a line break'
    assert rows[4]["invoice_id"] is None and rows[5]["amount"] is None
    assert rows[6]["invoice_date"] is None and rows[7]["payment_amount"] is None


def test_incremental_resend_refresh_and_audit(spark):
    stage = tempfile.mkdtemp(prefix="stage-")
    target = tempfile.mkdtemp(prefix="target-")
    write(stage, "landing/dt=1/a.csv", GOOD)
    staging.load_new_files(spark, stage, target)
    staging.load_new_files(spark, stage, target)
    assert staging.read_target(spark, target).count() == 2

    write(stage, "landing/dt=2/b.csv", GOOD[:1] + BAD)
    write(stage, "landing/dt=2/b_resend.csv", GOOD[:1])
    write(stage, "landing/dt=3/garbage.csv", ["\x00PK\x03,#REF!,??,<html>,,,,,\n"])
    staging.load_new_files(spark, stage, target, max_files_per_trigger=1)
    loaded = staging.read_target(spark, target)
    assert loaded.count() == 4
    quarantine = {(r[0], r[1]): r[2] for r in staging.read_quarantine(spark, target).collect()}
    assert quarantine == {
        ("landing/dt=2/b.csv", 3): "invoice_id",
        ("landing/dt=2/b.csv", 4): "amount",
        ("landing/dt=2/b.csv", 5): "invoice_date",
        ("landing/dt=2/b.csv", 6): "payment_amount",
        ("landing/dt=3/garbage.csv", 2): "invoice_id",
    }

    write(stage, "landing/dt=1/a.csv", GOOD + GOOD)  # rewritten under a loaded name: not read again
    staging.load_new_files(spark, stage, target)
    assert staging.read_target(spark, target).count() == 4

    audit = {r["file_name"]: (r["lines"], r["loaded"], r["rejected"], r["empty_load"])
             for r in staging.file_audit(spark, stage, target).collect()}
    assert audit["landing/dt=2/b.csv"] == (5, 1, 4, False)
    assert audit["landing/dt=3/garbage.csv"] == (1, 0, 1, True)

    staging.full_refresh(spark, stage, target)
    assert staging.read_target(spark, target).count() == 2 + 2 + 1 + 1
    staging.load_new_files(spark, stage, target)
    assert staging.read_target(spark, target).count() == 6


def test_batches_are_bounded_by_size_not_by_number_of_files(spark, monkeypatch):
    stage, targets = tempfile.mkdtemp(prefix="stage-"), [tempfile.mkdtemp(prefix="target-") for _ in range(2)]
    for k in range(3):
        write(stage, f"{k}.csv", GOOD)
    batches = []
    for target, size in zip(targets, (staging.BYTES_PER_BATCH, 1)):
        monkeypatch.setattr(staging, "BYTES_PER_BATCH", size)
        lines = spark.read.parquet(f"{staging.load_new_files(spark, stage, target)}/lines")
        assert lines.count() == 6
        batches.append(lines.select("batch_id").distinct().count())
    assert batches == [1, 3]


def test_empty_stage_gives_empty_typed_target(spark):
    stage = tempfile.mkdtemp(prefix="stage-")
    target = tempfile.mkdtemp(prefix="target-")
    staging.full_refresh(spark, stage, target)
    out = staging.read_target(spark, target)
    assert out.count() == 0
    assert out.schema == staging.TARGET_SCHEMA


def test_inferred_schema_merges_parquet_files(spark):
    stage = tempfile.mkdtemp(prefix="stage-")
    spark.createDataFrame([(1, "a")], "id bigint, memo string").write.parquet(f"{stage}/d=1")
    spark.createDataFrame([("x", 2, 3.5)], "extra string, id bigint, amount double").write.parquet(f"{stage}/d=2")
    merged = staging.infer_stage_schema(spark, stage, "parquet")
    assert set(merged.columns) == {"id", "memo", "extra", "amount"}
    rows = {r["id"]: r for r in merged.collect()}
    assert rows[1]["extra"] is None and rows[2]["memo"] is None and rows[2]["amount"] == 3.5


def test_columns_follow_the_header_and_names_stay_as_given(spark):
    stage = os.path.join(tempfile.mkdtemp(prefix="stage-"), "landing")
    swapped = HEADER.replace("amount,payment_amount", "payment_amount,amount")
    path = os.path.join(stage, "in/landing/a b+c.csv")
    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(swapped + "1,10,100,paid,5,7,USD,2024-01-02,\n")
    row = staging.stage_scan(spark, stage).first()
    assert (row["amount"], row["payment_amount"]) == (Decimal(7), Decimal(5))
    assert row["file_name"] == "in/landing/a b+c.csv" and row["line_no"] == 2


def test_compressed_files_load_and_lines_with_extra_fields_are_rejected(spark):
    stage, target = tempfile.mkdtemp(prefix="stage-"), tempfile.mkdtemp(prefix="target-")
    with gzip.open(os.path.join(stage, "a.csv.gz"), "wt", encoding="utf-8") as fh:
        fh.write(HEADER + GOOD[0] + "2,10,100,paid,5,7,USD,2024-01-02,,surplus\n")
    staging.load_new_files(spark, stage, target)
    assert [r["invoice_id"] for r in staging.read_target(spark, target).collect()] == [1]
    assert [(r["line_no"], r["reason"]) for r in staging.read_quarantine(spark, target).collect()] == [(3, "columns")]
    assert staging.file_audit(spark, stage, target).first().asDict() == {
        "file_name": "a.csv.gz", "lines": 2, "loaded": 1, "rejected": 1, "empty_load": False,
    }


def test_a_damaged_file_fails_the_load_and_loses_nothing(spark):
    """One byte of a staged file is flipped, so that its checksum no longer fits, and restored later."""
    stage, target = tempfile.mkdtemp(prefix="stage-"), tempfile.mkdtemp(prefix="target-")
    lines = spark.range(20000).selectExpr(
        "id invoice_id", "id transaction_id", "7 organization_id", "'paid' status", "'1.00' amount",
        "'1.00' payment_amount", "'USD' currency", "'2024-01-02' invoice_date", "'note' memo",
    )
    lines.coalesce(1).write.option("header", True).mode("append").csv(stage)
    path = next(os.path.join(stage, n) for n in os.listdir(stage) if n.endswith(".csv"))

    def flip():
        with open(path, "r+b") as fh:
            fh.seek(os.path.getsize(path) // 2)
            byte = fh.read(1)[0]
            fh.seek(-1, os.SEEK_CUR)
            fh.write(bytes([byte ^ 1]))

    flip()
    with pytest.raises(Exception):
        staging.load_new_files(spark, stage, target)
    flip()
    staging.load_new_files(spark, stage, target)
    loaded = staging.read_target(spark, target)
    assert (loaded.count(), loaded.select("line_no").distinct().count()) == (20000, 20000)


def test_parquet_files_of_any_table_load_once_and_whole(spark):
    """Columns in another order, a file cut short (made so for the test), its repair, and a run without news."""
    stage, target = tempfile.mkdtemp(prefix="stage-"), tempfile.mkdtemp(prefix="target-")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])

    def load():
        rows = staging.load_new_table_files(spark, stage, target, schema, lambda d: d.select("id", F.upper("name").alias("name")))
        return sorted(map(tuple, rows.collect()))

    assert load() == []
    spark.createDataFrame([(1, "a"), (1, "a")], schema).coalesce(1).write.parquet(f"{stage}/one")
    assert load() == [(1, "A"), (1, "A")]
    made = tempfile.mkdtemp(prefix="made-")
    spark.createDataFrame([("b", 2), ("c", 3)], "name string, id bigint").coalesce(1).write.parquet(f"{made}/two")
    whole = next(pathlib.Path(made, "two").glob("*.parquet")).read_bytes()
    staged = pathlib.Path(stage, "two.parquet")
    staged.write_bytes(whole[: len(whole) // 2])
    with pytest.raises(StreamingQueryException):
        load()
    staged.write_bytes(whole)
    assert load() == load() == [(1, "A"), (1, "A"), (2, "B"), (3, "C")]


@pytest.fixture
def many_files(spark):
    """A stage of 80 small files, every other one with its columns in another order, in a session that deals a task one file."""
    stage = tempfile.mkdtemp(prefix="stage-")
    names = HEADER.strip().split(",")
    for k in range(80):
        columns = names[::-1] if k % 2 else names
        line = {"invoice_id": "{n}", "status": f"s{k}"}
        text = ",".join(line.get(c, "") for c in columns) + "\n"
        (pathlib.Path(stage) / f"{k:02}.csv").write_text(",".join(columns) + "\n" + "".join(text.format(n=n) for n in range(2, 7)))
    settings = {"spark.sql.files.maxPartitionBytes": "4m", "spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield stage
    for name, value in before.items():
        spark.conf.set(name, value)


def test_a_scan_reads_many_small_files_in_one_task(spark, many_files):
    assert len(staging.read_stage_text(spark, many_files).inputFiles()) < 40
    rows = staging.stage_scan(spark, many_files).select("file_name", "line_no", "invoice_id", "status").collect()
    assert sorted(map(tuple, rows)) == [(f"{k:02}.csv", n, n, f"s{k}") for k in range(80) for n in range(2, 7)]


def test_a_load_takes_many_small_files_in_one_task(spark, many_files):
    tasks, cost = [], spark.conf.get("spark.sql.files.openCostInBytes")
    staging.take_new_files(
        spark, many_files, tempfile.mkdtemp(prefix="checkpoint-"), staging.STAGED_TEXT_SCHEMA, lambda lines: lines,
        lambda batch, _: tasks.append(batch.rdd.getNumPartitions()), "csv", staging.CSV_OPTIONS,
    )
    assert len(tasks) == 1 and tasks[0] < 40
    assert spark.conf.get("spark.sql.files.openCostInBytes") == cost


def test_an_audit_lists_many_files_in_one_task(spark, many_files):
    assert staging.list_staged_files(spark, many_files).rdd.getNumPartitions() < 80
    audit = staging.file_audit(spark, many_files, tempfile.mkdtemp(prefix="target-"))
    assert {tuple(row)[1:] for row in audit.collect()} == {(0, 0, 0, True)} and audit.count() == 80


def test_a_load_works_out_each_file_name_once(spark, many_files, monkeypatch):
    """The scan hands on paths as they are; decoding them line by line takes a fifth of its time."""
    plans, take_new_files = [], staging.take_new_files

    def keep_plan(spark, location, checkpoint, schema, select, *args):
        scan = spark.read.schema(schema).options(**staging.CSV_OPTIONS).csv(location)
        plans.append(select(scan)._jdf.queryExecution().toString())
        take_new_files(spark, location, checkpoint, schema, select, *args)

    monkeypatch.setattr(staging, "take_new_files", keep_plan)
    target = tempfile.mkdtemp(prefix="target-")
    staging.load_new_files(spark, many_files, target)
    assert len(plans) == 1 and "url_decode" not in plans[0]
    names = staging.read_target(spark, target).select("file_name").distinct().collect()
    assert sorted(row["file_name"] for row in names) == [f"{k:02}.csv" for k in range(80)]


def test_folders_are_listed_many_in_one_task(spark):
    stage, context = tempfile.mkdtemp(prefix="stage-"), spark.sparkContext
    for k in range(60):
        write(stage, f"dt={k}/a.csv", GOOD[:1])
    context.setJobGroup("listing", "folders of a stage")
    try:
        with staging.many_small_files(spark):
            spark.read.schema(staging.STAGED_TEXT_SCHEMA).options(**staging.CSV_OPTIONS).csv(stage)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 2 * context.defaultParallelism


def test_each_field_is_converted_once(spark):
    """A line's reason looks at the converted fields and doesn't convert them again."""
    columns = ", ".join(f"{name} string" for name in staging.STAGED_COLUMNS)
    values = ("1", "x", "", " open ", "1,0", "2.5", "", "2024-02-30", "")
    text = spark.createDataFrame([("a.csv", 2, *values, False), ("a.csv", 3, *values, True)], f"file_name string, line_no bigint, {columns}, malformed boolean")
    lines = staging.convert_lines(text)
    assert lines._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == len(staging.CONVERTED_FIELDS)
    assert [tuple(row)[2:] for row in lines.orderBy("line_no").collect()] == [
        (1, None, None, " open ", None, Decimal("2.50"), None, None, None, reason) for reason in ("transaction_id", "columns")
    ]


def test_lines_are_not_sorted_to_part_loaded_from_rejected(spark):
    stage, target = tempfile.mkdtemp(prefix="stage-"), tempfile.mkdtemp(prefix="target-")
    write(stage, "a.csv", [GOOD[0], BAD[0]] * 3)
    name, used = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(name)
    staging.take_new_files(
        spark, stage, f"{target}/seen", staging.STAGED_TEXT_SCHEMA, staging.with_file_path,
        lambda batch, _: used.append(batch.sparkSession.conf.get(name)), "csv", staging.CSV_OPTIONS,
    )
    assert (used, spark.conf.get(name)) == (["2"], before)
    staging.load_new_files(spark, stage, target)
    assert sorted(r["line_no"] for r in staging.read_target(spark, target).collect()) == [2, 4, 6]
    assert sorted(r["line_no"] for r in staging.read_quarantine(spark, target).collect()) == [3, 5, 7]
