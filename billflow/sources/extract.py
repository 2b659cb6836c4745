"""Extracts: the rows of a SQL text or file, and partitioned reads from a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_sql_file(spark: SparkSession, path: str) -> str:
    """The text of a SQL file, read through Spark so any cluster file system works."""
    return spark.read.text(path, wholetext=True).first()[0]


def sql_extract(
    spark: SparkSession,
    query: str | None = None,
    query_file: str | None = None,
    args: dict | None = None,
) -> DataFrame:
    """Rows of a SQL query over the registered tables, left distributed.

    The query is given as text or as a file; the file wins if both are given.
    ``args`` binds named parameters (``:name``) safely instead of pasting values
    into the text.
    """
    text = read_sql_file(spark, query_file) if query_file else query
    if not text:
        raise ValueError("give a query or a query file")
    return spark.sql(text.strip().rstrip(";"), args=args or None)


def jdbc_extract(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int = 8,
    properties: dict | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read a database table in ``num_partitions`` parallel range chunks.

    The chunk bounds come from one ``min``/``max`` query pushed to the database.
    Spark's range chunks cover every value: the first chunk also takes values
    below the lower bound and NULLs, the last those above the upper bound, so no
    row is lost or read twice at a boundary.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    bounds_query = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) bounds"
    bounds = spark.read.jdbc(url, bounds_query, properties=props).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = int(bounds[0]), int(bounds[1])
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, min(num_partitions, hi - lo + 1)),
        properties=props,
    )


