"""The history of every invoice, kept in a table across runs.

Each run writes the versions that its loads began or closed and the latest version of every other invoice.
Versions closed in earlier runs are never read or written again to take in new loads. Closed versions stand first in
each file, so that readers of the history skip the latest versions of earlier runs, which are most of their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.operators.history import next_versions
from billflow.plans import publish

TABLE = "invoice_history"
# Spark's default type for timestamps in Parquet has no statistics, so readers couldn't skip rows by it.
TIMESTAMP_TYPE = ("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def record_invoice_loads(spark: SparkSession, loads: DataFrame, root: str) -> DataFrame:
    """Take more invoice loads into the history under ``root`` and return the whole history.

    Runs must come in order of ``loaded_at``. A repeated run changes nothing, and one that stops before its
    new versions are published leaves the history as it was.
    """
    paths = publish.published_paths(spark, root, TABLE)
    if paths:
        latest = spark.read.parquet(paths[-1]).where("valid_to is null")
    else:
        latest = loads.where(F.lit(False)).withColumnRenamed("loaded_at", "valid_from").withColumn("last_load", F.col("valid_from"))
    version = publish.new_version()
    versions = next_versions(latest, loads, "invoice_id", "loaded_at").sortWithinPartitions(F.col("valid_to").isNull())
    name, used = TIMESTAMP_TYPE
    before = spark.conf.get(name)
    spark.conf.set(name, used)
    try:
        publish.write_version(versions, root, TABLE, version)
    finally:
        spark.conf.set(name, before)
    publish.switch_published(spark, root, [TABLE], version)
    return read_invoice_history(spark, root)


def read_invoice_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per invoice version with the time span in which it held; the latest has no ``valid_to``."""
    paths = publish.published_paths(spark, root, TABLE)
    history = spark.read.parquet(paths[-1])
    if len(paths) > 1:
        history = spark.read.parquet(*paths[:-1]).where("valid_to is not null").unionByName(history)
    return history.drop("last_load")
