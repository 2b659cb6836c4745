"""The transform-layer view stores nothing: rows added to the raw table appear on the next read."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from billflow.plans import billing

SCHEMA = (
    "invoice_id bigint, transaction_id bigint, organization_id bigint, status string, amount decimal(18,2), "
    "payment_amount decimal(18,2), currency string, invoice_date date, loaded_at timestamp"
)


def rows(first_id: int, n: int):
    stamp = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return [(first_id + i, None, 7, "paid", Decimal("1.50"), None, "USD", dt.date(2024, 1, 1), stamp) for i in range(n)]


def test_fact_view_recomputes_on_every_read(spark):
    tables = tempfile.mkdtemp(prefix="tables-")
    raw = os.path.join(tables, "invoices.parquet")
    spark.createDataFrame(rows(1, 3), SCHEMA).write.parquet(f"{raw}/part=1")
    view = billing.register_fact_view(spark, tables, raw="raw_view_test", transform="transform_view_test")
    assert [tuple(r) for r in spark.table(view).collect()] == [(7, "paid", Decimal("4.50"), None)]
    spark.createDataFrame(rows(10, 2), SCHEMA).write.parquet(f"{raw}/part=2")
    assert [tuple(r) for r in spark.table(view).collect()] == [(7, "paid", Decimal("7.50"), None)]
    assert spark.sql(f"SHOW CREATE TABLE {view}").first()[0].upper().find("CREATE VIEW") >= 0
