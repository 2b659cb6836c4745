"""Parent chains: roots, depths and loops, against a brute-force walk."""

from __future__ import annotations

from pyspark.sql import functions as F

from billflow.operators import hierarchy


def brute_force_roots(rows):
    parent = {p: q for p, q in rows}
    out = {}
    for start in parent:
        seen, node, depth = {start}, start, 0
        while True:
            nxt = parent[node]
            if nxt is None or nxt == node or nxt not in parent:
                out[start] = (node, depth, False)
                break
            if nxt in seen:
                out[start] = (None, None, True)
                break
            seen.add(nxt)
            node, depth = nxt, depth + 1
    return out


def test_roots_depths_and_loops(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 4), (5, 77), (6, 7), (7, 6), (8, 6), (9, 3)]
    rows += [(100 + i, 100 + i - 1 if i else None) for i in range(40)]  # a chain forty links long
    projects = spark.createDataFrame(rows, "project_id bigint, parent_id bigint")
    got = {r[0]: (r[1], r[2], r[3]) for r in hierarchy.hierarchy_roots(projects).collect()}
    assert got == brute_force_roots(rows)
    assert got[139] == (100, 39, False)
    assert got[8] == (None, None, True)


def test_roots_on_table(spark, sf001):
    projects = spark.read.parquet(f"{sf001}/projects.parquet")
    rows = [(r[0], r[1]) for r in projects.select("project_id", "parent_id").collect()]
    got = {r[0]: (r[1], r[2], r[3]) for r in hierarchy.hierarchy_roots(projects).collect()}
    assert got == brute_force_roots(rows)


def test_multilevel_rollup(spark):
    projects = spark.createDataFrame(
        [(1, None, "integration parent"), (2, 1, "integration child"), (3, 2, "integration child"),
         (4, 3, "change order"), (5, 6, "integration child"), (6, 5, "integration child")],
        "project_id bigint, parent_id bigint, project_type string",
    )
    reporting = {r[0]: r[1] for r in hierarchy.reporting_projects(projects).collect()}
    assert reporting == {1: 1, 2: 1, 3: 1, 4: 4}
    entries = spark.createDataFrame(
        [(1, "forecast", True, None, 1.0), (2, "actual", True, True, 2.0), (3, "actual", True, False, 4.0),
         (3, "forecast", True, None, 8.0), (5, "forecast", True, None, 16.0)],
        "project_id bigint, kind string, billable boolean, approved boolean, hours double",
    ).withColumn("hours", F.col("hours").cast("decimal(18,2)"))
    got = {r[0]: (r[1], float(r[2]), float(r[3])) for r in hierarchy.multilevel_rollup(projects, entries).collect()}
    assert got == {1: (3, 2.0, 9.0), 4: (1, 0.0, 0.0)}
