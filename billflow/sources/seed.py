"""Seed files: small headed CSV lookups loaded with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCOUNT_SEGMENTS_SCHEMA = T.StructType(
    [
        T.StructField("account_name", T.StringType()),
        T.StructField("account_csn", T.LongType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("account_segmentation", T.StringType()),
    ]
)


def load_seed(spark: SparkSession, path: str, schema: T.StructType = ACCOUNT_SEGMENTS_SCHEMA) -> DataFrame:
    """Read a headed CSV seed with the declared schema, never an inferred one.

    Handles a UTF-8 byte-order mark, CRLF line ends, quoted fields with doubled
    inner quotes and embedded commas; an empty field is NULL. Values keep their
    spaces. A malformed line fails the load instead of being skipped.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
