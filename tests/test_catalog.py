"""Scanning catalog tables by name pattern, and running SQL from text or a file."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from billflow.sources.catalog import like_to_regex, matching_tables, table_pattern_scan
from billflow.sources.extract import sql_extract
from billflow.sources.tables import ensure_database


def test_like_patterns():
    import re

    assert re.match(like_to_regex("inv%"), "inv_a")
    assert re.match(like_to_regex("inv_a"), "invXa")
    assert not re.match(like_to_regex("inv%"), "org")


def test_pattern_scan_with_exclusion(spark):
    ensure_database(spark, "pattern_test")
    spark.sql("CREATE OR REPLACE VIEW pattern_test.inv_a AS SELECT 1 AS id, 'x' AS a")
    spark.sql("CREATE OR REPLACE VIEW pattern_test.INV_B AS SELECT 2 AS id, 3.5 AS b")
    spark.sql("CREATE OR REPLACE VIEW pattern_test.inv_tmp AS SELECT 3 AS id")
    spark.sql("CREATE OR REPLACE VIEW pattern_test.org AS SELECT 4 AS id")
    spark.sql("SELECT 5 AS id").createOrReplaceTempView("inv_temp_view")
    assert matching_tables(spark, "pattern_test", "INV%", "%tmp") == ["inv_a", "inv_b"]
    rows = sorted(map(tuple, table_pattern_scan(spark, "pattern_test", "inv%", "%tmp").collect()))
    assert rows == [("inv_a", 1, "x", None), ("inv_b", 2, None, Decimal("3.5"))]


def test_sql_file_wins_over_text(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sql-"), "q.sql")
    with open(path, "w") as fh:
        fh.write("SELECT 2 AS answer;\n")
    assert sql_extract(spark, query="SELECT 1 AS answer", query_file=path).first()["answer"] == 2
    assert sql_extract(spark, query="SELECT :x AS answer", args={"x": 7}).first()["answer"] == 7
