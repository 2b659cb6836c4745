"""From staged invoice files to the balance report, every invoice counted once.

Invoices are held in a table that starts from the billing system's current invoices. Each run takes the files staged since
the last one, sets aside the lines that can't be used, and merges the others: a staged line replaces the held
invoice with its number. When several lines name one invoice, that of the last file name counts, and in it the last
line, so neither a resent file nor the order of deliveries changes the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from billflow.operators import balance
from billflow.sources import held, staging

COLUMNS = ("invoice_id", "transaction_id", "organization_id", "status", "amount", "payment_amount", "currency", "invoice_date")
#: What decides between lines of the same invoice.
NEWEST = ("file_name", "line_no")


def take_staged_invoices(
    spark: SparkSession, location: str, root: str, invoices: DataFrame, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge the invoice files staged since the last run into the table under ``root``; return all held invoices.

    ``invoices`` has each known invoice once. It fills the table in the first run and isn't read later. Files are
    taken a bounded number at a time, and a run that stops halfway goes on where it stopped.
    """
    base = root.rstrip("/")
    if not held.recorded_folders(spark, f"{base}/invoices"):
        started = invoices.select(*COLUMNS, F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_no"))
        held.merge_batch(started, f"{base}/invoices", 0, "invoice_id", NEWEST)

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = held.batch_folder(f"{base}/lines", batch_id)
        lines = staging.convert_lines(staging.number_lines(batch, location))
        missing = F.when(F.col("invoice_id").isNull(), F.lit("invoice_id"))
        lines.withColumn("reason", F.coalesce("reason", missing)).write.parquet(folder)
        written = spark.read.parquet(folder)
        accepted = written.where("reason is null").select(*COLUMNS, *NEWEST)
        held.merge_batch(accepted, f"{base}/invoices", batch_id + 1, "invoice_id", NEWEST)
        refused = written.where("reason is not null").select("file_name", "line_no", "reason")
        refused.write.mode("append").parquet(f"{base}/refused")

    staging.take_new_files(
        spark, location, f"{base}/checkpoint", staging.STAGED_TEXT_SCHEMA, staging.with_file_path,
        write, "csv", staging.CSV_OPTIONS, max_files_per_trigger,
    )
    return held.read_held(spark, f"{base}/invoices")


def refused_lines(spark: SparkSession, root: str) -> DataFrame:
    """Staged lines that were set aside, with their file, line number and reason."""
    try:
        lines = spark.read.schema(staging.QUARANTINE_SCHEMA).parquet(f"{root.rstrip('/')}/refused")
    except AnalysisException:
        return spark.createDataFrame([], staging.QUARANTINE_SCHEMA)
    return lines.distinct()  # a batch repeated after a failure sets its lines aside again


def staged_balance_report(spark: SparkSession, location: str, root: str, invoices: DataFrame, threshold=balance.DEFAULT_THRESHOLD) -> DataFrame:
    """The balance report over all held invoices, once every file now staged is taken."""
    return balance.balance_report(balance.balance_totals(take_staged_invoices(spark, location, root, invoices)), threshold)
