"""Scanning catalog tables by name pattern."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def like_to_regex(pattern: str) -> str:
    """SQL LIKE pattern ('%' any run, '_' one character) as an anchored regex."""
    parts = []
    for ch in pattern:
        if ch == "%":
            parts.append(".*")
        elif ch == "_":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return "^" + "".join(parts) + "$"


def matching_tables(spark: SparkSession, database: str, pattern: str = "%", exclude: str = "") -> list[str]:
    """Sorted names of the database's tables and views matching ``pattern``, minus ``exclude``.

    Both patterns are SQL LIKE patterns matched case-insensitively; temporary
    views, which the catalog lists alongside, are not included.
    """
    keep = re.compile(like_to_regex(pattern), re.IGNORECASE)
    drop = re.compile(like_to_regex(exclude), re.IGNORECASE) if exclude else None
    names = [
        t.name
        for t in spark.catalog.listTables(database)
        if not t.isTemporary and keep.match(t.name) and not (drop and drop.match(t.name))
    ]
    return sorted(names)


def table_pattern_scan(spark: SparkSession, database: str, pattern: str = "%", exclude: str = "") -> DataFrame:
    """All rows of every matching table as one table tagged with ``table_name``.

    Columns are matched by name; a column a table lacks is NULL on its rows.
    Columns shared by all matching tables come first, then each table's own
    columns in table order.
    """
    names = matching_tables(spark, database, pattern, exclude)
    if not names:
        raise ValueError(f"no table in {database} matches {pattern!r}")
    frames = [spark.table(f"{database}.{n}").withColumn("table_name", F.lit(n.lower())) for n in names]
    common = [c for c in frames[0].columns if all(c in f.columns for f in frames[1:]) and c != "table_name"]
    ordered = ["table_name"] + common
    for f in frames:
        ordered += [c for c in f.columns if c not in ordered]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return union.select(*ordered)
