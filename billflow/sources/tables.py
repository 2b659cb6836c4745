"""Raw source tables: one Parquet dataset per table under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billflow.session import work_root

BILLING_TABLES = ("invoices", "organizations", "invoice_landing", "account_segments")
PROJECT_TABLES = ("projects", "project_entries")
SOURCE_TABLES = BILLING_TABLES + PROJECT_TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """All rows of a raw table exactly as stored: no filter, dedup or type change."""
    return spark.read.parquet(table_path(tables_dir, name))


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create a catalog database if missing, storing its files under the shared work folder.

    Views hold no rows, but a database still gets a folder; placing it under the
    shared folder keeps the current directory clean on every machine.
    """
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{work_root(spark)}/catalog/{database}.db'")


def register_tables(
    spark: SparkSession,
    tables_dir: str,
    names=SOURCE_TABLES,
    database: str | None = None,
) -> list[str]:
    """Expose raw tables by name in the catalog.

    Without ``database`` they become temporary views. With one, they become views
    in that database over the table files, so other persistent views may use them
    and every read lists the files again.
    """
    registered = []
    if database:
        ensure_database(spark, database)
    for name in names:
        path = table_path(tables_dir, name)
        if database:
            spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{path}`")
            registered.append(f"{database}.{name}")
        else:
            spark.read.parquet(path).createOrReplaceTempView(name)
            registered.append(name)
    return registered
