"""A streamed aggregate, stopped and restarted over arriving files, equals the batch result."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from billflow.operators import models
from billflow.streaming import aggregates


def invoice_rows(start: int, n: int):
    utc = dt.timezone.utc
    statuses = ["paid", "open", "refunded", None, "PAID", "pending"]
    return [
        (i, None, i % 4 if i % 9 else None, statuses[i % 6], None if i % 11 == 0 else Decimal(i % 13 - 4),
         None, "USD", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, tzinfo=utc) + dt.timedelta(hours=i))
        for i in range(start, start + n)
    ]


@pytest.mark.parametrize("recorded", [False, True])
def test_a_batch_that_fails_before_it_is_committed_counts_once(spark, monkeypatch, recorded):
    """The third batch fails, before or after its sums are recorded; the restart replays it, merging as it goes."""
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="tables-")
    rows = [invoice_rows(k * 20, 20) for k in range(5)]
    for k, part in enumerate(rows):
        spark.createDataFrame(part, aggregates.INVOICE_SCHEMA).coalesce(1).write.parquet(f"{landing}/delivery={k}")
    record = aggregates.record_batch

    def fail(spark, base, batch_id, merged, path):
        if batch_id < 2 or recorded:
            record(spark, base, batch_id, merged, path)
        if batch_id == 2:
            raise OSError("storage went away")

    monkeypatch.setattr(aggregates, "MERGE_EVERY", 2)
    with monkeypatch.context() as broken:
        broken.setattr(aggregates, "record_batch", fail)
        with pytest.raises(StreamingQueryException):
            aggregates.run_until_caught_up(aggregates.invoice_fact_stream(spark, landing, root, 1))
    aggregates.run_until_caught_up(aggregates.invoice_fact_stream(spark, landing, root, 1))
    batch = spark.createDataFrame(sum(rows, []), aggregates.INVOICE_SCHEMA)
    streamed = aggregates.current_table(spark, root, "invoice_fact")
    assert streamed.schema == models.invoice_fact(batch).schema
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, models.invoice_fact(batch).collect()), key=str)
