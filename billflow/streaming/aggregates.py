"""Streaming versions of the invoice fact, the balance totals and quarterly project totals.

Rows arrive as Parquet files in a landing folder. Each micro-batch is summed by itself, and its sums are
written to a folder of their own; a record in ``{table}/batches`` then makes them count. Readers add up the
sums of all batches. Every fiftieth batch also takes in the sums before it, so a read never opens more than fifty
folders and no other batch touches the rest of the table. A batch that is replayed after a failure
is recorded twice and counted once, and the files that readers may have open are never overwritten.

Sums do not depend on arrival order, so late rows are simply added to their group; no watermark drops
them and the query keeps no state but the names of the files it has read. The fact over current invoices, in which
a later version of an invoice replaces the one before, holds the invoices themselves (see ``billflow.sources.held``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from billflow.operators import balance, forecast, models
from billflow.sources import held

#: What each table is summed by.
KEYS = {
    "invoice_fact": ("organization_id", "status"),
    "balance_totals": ("organization_id",),
    "forecast_quarterly_totals": ("project_id", "quarter_start"),
}
#: Every so many batches, one takes in the sums of all before it.
MERGE_EVERY = 50
BATCHES_SCHEMA = "batch_id bigint, merged boolean, path string"

INVOICE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("organization_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("payment_amount", T.DecimalType(18, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("work_date", T.DateType()),
        T.StructField("kind", T.StringType()),
        T.StructField("booking", T.StringType()),
        T.StructField("billable", T.BooleanType()),
        T.StructField("approved", T.BooleanType()),
        T.StructField("hours", T.DecimalType(18, 2)),
        T.StructField("revenue", T.DecimalType(18, 2)),
        T.StructField("deferred_revenue", T.DecimalType(18, 2)),
        T.StructField("expenses", T.DecimalType(18, 2)),
        T.StructField("entered_at", T.TimestampType()),
    ]
)


def _read_landing(spark: SparkSession, landing: str, schema: T.StructType, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def add_up(sums: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per key from the sums of several batches, each column in its own type."""
    values = [field for field in sums.schema.fields if field.name not in keys]
    return sums.groupBy(*keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in values])


def record_batch(spark: SparkSession, base: str, batch_id: int, merged: bool, path: str) -> None:
    """Make the sums in ``path`` count as those of a batch."""
    row = spark.createDataFrame([(batch_id, merged, path)], BATCHES_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{base}/batches")


def recorded_sums(spark: SparkSession, base: str, before: int | None = None) -> DataFrame | None:
    """Sums of the recorded batches (those with a smaller id than ``before``), or None without any."""
    try:
        batches = spark.read.schema(BATCHES_SCHEMA).parquet(f"{base}/batches")
    except AnalysisException:
        return None
    if before is not None:
        batches = batches.where(F.col("batch_id") < before)
    last = batches.where("merged").agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    since = batches.where(F.col("batch_id") >= last).groupBy("batch_id").agg(F.max("path").alias("path"))
    return spark.read.parquet(*[row["path"] for row in since.collect()])


def maintain_table(
    rows: DataFrame, root: str, table: str, sums: Callable[[DataFrame], DataFrame], available_now: bool = True
) -> StreamingQuery:
    """Keep ``table`` under ``root`` equal to ``sums`` of all streaming ``rows``. The checkpoint sits beside the table."""
    base = f"{root.rstrip('/')}/{table}"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, new = batch.sparkSession, sums(batch)
        merged = batch_id % MERGE_EVERY == 0
        held = recorded_sums(spark, base, before=batch_id) if merged else None
        if held is not None:
            new = add_up(held.unionByName(new), KEYS[table])
        path = f"{base}/sums/{batch_id:012d}-{uuid.uuid4().hex}"
        new.write.parquet(path)
        record_batch(spark, base, batch_id, merged, path)

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def invoice_fact_stream(
    spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = 1000
) -> StreamingQuery:
    """Maintain ``invoice_fact`` over invoice files arriving in ``landing``."""
    invoices = _read_landing(spark, landing, INVOICE_SCHEMA, max_files_per_trigger)
    return maintain_table(invoices, root, "invoice_fact", models.invoice_fact)


def _fact_by_part(invoices: DataFrame) -> DataFrame:
    return invoices.groupBy("part", *models.FACT_KEYS).agg(F.sum("amount").alias("amount"), F.sum("payment_amount").alias("payment_amount"))


def current_invoice_fact_stream(
    spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Maintain the invoice fact over the latest version of each invoice, for invoice files arriving in ``landing``.

    Versions are merged into a table that holds each invoice once, and the parts of it that a batch touches are summed anew.
    So an invoice whose status changes leaves its old group, and a version that comes late changes nothing. Changed invoices
    may lie in any part, so a batch can write the whole table anew; unless a number of files is given, it takes in all that has arrived.
    """
    base = f"{root.rstrip('/')}/invoice_fact_current"
    invoices = _read_landing(spark, landing, INVOICE_SCHEMA, max_files_per_trigger)
    # Chosen before the stream is cut into batches, as a batch reads all columns of its stream.
    rows = invoices.select("invoice_id", "organization_id", "status", "amount", "payment_amount", "loaded_at")

    def write(batch: DataFrame, batch_id: int) -> None:
        held.merge_batch(batch, base, batch_id, "invoice_id", ["loaded_at"], summary=_fact_by_part)

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_invoice_fact(spark: SparkSession, root: str) -> DataFrame | None:
    """The fact kept by :func:`current_invoice_fact_stream` as of its latest batch, or None before the first."""
    sums = held.read_held(spark, f"{root.rstrip('/')}/invoice_fact_current", "summary")
    return None if sums is None else add_up(sums, models.FACT_KEYS)


def balance_totals_stream(
    spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = 1000
) -> StreamingQuery:
    """Maintain ``balance_totals``, from which :func:`current_balance_report` takes its labels."""
    invoices = _read_landing(spark, landing, INVOICE_SCHEMA, max_files_per_trigger)
    return maintain_table(invoices, root, "balance_totals", balance.balance_totals)


def quarterly_totals_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    as_of: dt.date | str,
    max_files_per_trigger: int | None = 1000,
) -> StreamingQuery:
    """Maintain ``forecast_quarterly_totals`` over entry files arriving in ``landing``."""
    entries = _read_landing(spark, landing, ENTRY_SCHEMA, max_files_per_trigger)
    return maintain_table(
        entries, root, "forecast_quarterly_totals", lambda batch: forecast.quarterly_totals(batch, as_of)
    )


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process every file present at its start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_table(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """A maintained table as of its latest batch, or None before the first."""
    sums = recorded_sums(spark, f"{root.rstrip('/')}/{table}")
    return None if sums is None else add_up(sums, KEYS[table])


def current_balance_report(spark: SparkSession, root: str, threshold=balance.DEFAULT_THRESHOLD) -> DataFrame | None:
    """The balance report over the maintained totals, or None before the first batch."""
    totals = current_table(spark, root, "balance_totals")
    return None if totals is None else balance.balance_report(totals, threshold)
