"""Invoices delivered in more than one staged file: harmless resends, or copies that contradict each other.

For each invoice and file the number of lines is held with the least and the greatest digest of their values; an invoice
whose least and greatest digest differ has conflicting lines. New files are merged into the parts of this table that
their invoice numbers fall into, and only the report of those parts is made anew. So a new file is compared with all that came
before, while nothing else is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.sources import held, staging

VALUES = [name for name in staging.TARGET_SCHEMA.fieldNames() if name not in ("file_name", "line_no")]
REPORT_SCHEMA = "invoice_id bigint, files bigint, lines bigint, first_file string, conflicting boolean"


def invoices_by_file(lines: DataFrame) -> DataFrame:
    """(invoice_id, file_name, lines, low, high): how often each file has an invoice, and the bounds of its digests."""
    digest = F.unhex(F.sha2(F.to_json(F.struct(*VALUES), {"ignoreNullFields": "false"}), 256))
    return (
        lines.where("reason is null and invoice_id is not null").withColumn("digest", digest)
        .groupBy("invoice_id", "file_name")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("digest").alias("low"), F.max("digest").alias("high"))
    )


def deliveries(by_file: DataFrame) -> DataFrame:
    """One row per part and invoice over all its files."""
    return by_file.groupBy("part", "invoice_id").agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"), F.min("file_name").alias("first_file"),
        (F.min("low") != F.max("high")).alias("conflicting"),
    )


def report_resent_invoices(
    spark: SparkSession, location: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take the invoice files staged since the last run and return the report over all files taken so far.

    Lines that can't be loaded and lines without an invoice number don't count. Neither the order of files nor the number of
    runs changes the report, and a batch repeated after a failure counts once.
    """
    base = root.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = held.batch_folder(f"{base}/lines", batch_id)
        invoices_by_file(staging.convert_lines(staging.number_lines(batch, location))).write.parquet(folder)
        held.merge_batch(
            spark.read.parquet(folder), f"{base}/invoices", batch_id, "invoice_id", ["lines"], summary=deliveries, within=["file_name"]
        )

    staging.take_new_files(
        spark, location, f"{base}/checkpoint", staging.STAGED_TEXT_SCHEMA, staging.with_file_path,
        write, "csv", staging.CSV_OPTIONS, max_files_per_trigger,
    )
    known = held.read_held(spark, f"{base}/invoices", "summary")
    return spark.createDataFrame([], REPORT_SCHEMA) if known is None else known.where("files > 1")
