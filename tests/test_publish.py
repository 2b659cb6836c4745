"""Write, audit, publish: whole replacement, blocked runs keep the old tables, history appends."""

from __future__ import annotations

import datetime as dt
import tempfile

from billflow.operators import checks
from billflow.plans import publish


def test_publish_replaces_never_doubles(spark):
    root = tempfile.mkdtemp(prefix="published-")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    publish.publish_table(spark, df, root, "t")
    again = publish.publish_table(spark, df, root, "t")
    assert again.count() == 2


def test_gate_blocks_on_error_but_not_on_warning(spark):
    root = tempfile.mkdtemp(prefix="published-")
    suite = [
        checks.Check("ids_present", "facts", checks.ERROR, lambda d: checks.not_null(d, "id")),
        checks.Check("no_negative", "facts", checks.WARN, lambda d: checks.not_less_than_zero(d, "v", "id")),
    ]
    clean = {"facts": spark.createDataFrame([(1, 5), (2, -1)], "id bigint, v int"),
             "dims": spark.createDataFrame([(1,)], "id bigint")}
    first = publish.gated_publish(spark, clean, suite, root)
    assert {r["published"] for r in first.collect()} == {True}
    assert {r["check_name"]: r["status"] for r in first.collect()} == {"ids_present": "pass", "no_negative": "warn"}

    dirty = {"facts": spark.createDataFrame([(None, 5), (3, 1)], "id bigint, v int"),
             "dims": spark.createDataFrame([(9,), (8,)], "id bigint")}
    second = publish.gated_publish(spark, dirty, suite, root)
    assert {r["published"] for r in second.collect()} == {False}
    assert sorted(r["id"] for r in publish.read_published(spark, root, "facts").collect()) == [1, 2]
    assert [r["id"] for r in publish.read_published(spark, root, "dims").collect()] == [1]


def test_check_history_appends_per_run(spark):
    path = tempfile.mkdtemp(prefix="history-") + "/history"
    results = spark.createDataFrame(
        [("a", "m", "error", 0, "pass"), ("b", "m", "error", 2, "fail")], publish.CHECK_RESULT_SCHEMA
    )
    first = publish.append_check_history(results, path, "run-1", dt.datetime(2025, 1, 1, 23, 30, tzinfo=dt.timezone.utc))
    publish.append_check_history(results, path, "run-2", dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc))
    assert first.count() == 2
    assert {r["run_date"] for r in first.collect()} == {dt.date(2025, 1, 1)}
    history = spark.read.schema(publish.CHECK_HISTORY_SCHEMA).parquet(path)
    assert history.count() == 4
    assert history.where("run_id = 'run-1'").count() == 2
    again = publish.append_check_history(results, path, "run-1", dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    assert again.count() == 2
