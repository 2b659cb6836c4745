"""Forecast operators: quarterly totals, spine, running totals, completion, wide and long forms."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from billflow.operators import forecast
from billflow.plans import forecast as plans

ENTRY_SCHEMA = (
    "project_id bigint, work_date date, kind string, booking string, billable boolean, approved boolean, "
    "hours decimal(18,2), revenue decimal(18,2), deferred_revenue decimal(18,2), expenses decimal(18,2)"
)


def test_documented_running_totals(spark):
    quarters = ["2022-05-01", "2022-08-01", "2022-11-01", "2023-02-01", "2023-05-01", "2023-08-01"]
    hours = ["428.75", "1144.5", "1157.5", "860", "667", "-294.25"]
    spine = spark.createDataFrame(
        [(1, dt.date.fromisoformat(q), Decimal(h), Decimal("0")) for q, h in zip(quarters, hours)],
        "project_id bigint, quarter_start date, billable_hours decimal(28,2), deferred_revenue decimal(28,2)",
    )
    running = [r["running_hours"] for r in forecast.running_totals(spine).orderBy("quarter_start").collect()]
    assert running == [Decimal(x) for x in ["428.75", "1573.25", "2730.75", "3590.75", "4257.75", "3963.50"]]
    projects = spark.createDataFrame([(1,), (2,)], "project_id bigint")
    pc = forecast.percent_complete(projects, spine, quarters[0], quarters[-1]).orderBy("project_id", "quarter_start").collect()
    assert [r["running_hours"] for r in pc[:6]] == running and {r["eac_hours"] for r in pc[:6]} == {Decimal("3963.50")}
    assert pc[4]["percent_complete"] > 1
    assert pc[5]["percent_complete"] == pytest.approx(1.0)
    assert [(r["running_hours"], r["percent_complete"]) for r in pc[6:]] == [(Decimal("0.00"), None)] * 6
    # Hours outside the quarters shown count towards the estimate alone.
    late = forecast.percent_complete(projects, spine, quarters[1], quarters[2]).where("project_id = 1").orderBy("quarter_start").collect()
    assert [r["running_hours"] for r in late] == [Decimal("1144.50"), Decimal("2302.00")]
    assert {r["eac_hours"] for r in late} == {Decimal("3963.50")}


@pytest.fixture
def entries(spark):
    d = dt.date.fromisoformat
    rows = [
        (1, d("2024-11-08"), "actual", None, True, True, Decimal("2"), Decimal("200"), Decimal("5"), None),
        (1, d("2024-11-12"), "actual", None, True, True, Decimal("3"), Decimal("300"), None, Decimal("1")),
        (1, d("2024-11-12"), "forecast", "hard", True, None, Decimal("4"), Decimal("400"), None, None),
        (1, d("2024-11-09"), "forecast", "soft", True, None, Decimal("5"), Decimal("500"), None, None),
        (1, d("2025-02-03"), "forecast", None, True, None, Decimal("6"), Decimal("600"), None, None),
        (1, d("2025-02-03"), "forecast", "soft", None, None, Decimal("7"), None, None, None),
        (2, d("2024-01-31"), "actual", None, False, False, Decimal("-1"), Decimal("10"), Decimal("-3"), None),
        (None, d("2024-11-20"), "forecast", "hard", True, None, Decimal("8"), Decimal("800"), None, None),
    ]
    return spark.createDataFrame(rows, ENTRY_SCHEMA)


def test_quarterly_totals(entries):
    got = {(r["project_id"], r["quarter_start"]): r for r in forecast.quarterly_totals(entries, "2024-11-15").collect()}
    q = got[(1, dt.date(2024, 11, 1))]
    assert q["actual_hours"] == Decimal("5.00") and q["forecast_hours"] == Decimal("9.00")
    assert q["hard_hours"] == Decimal("4.00") and q["soft_hours"] == Decimal("5.00")
    # cutoff 2024-11-10: the actual of the 8th and the forecast of the 12th are billable
    assert q["billable_hours"] == Decimal("6.00") and q["billable_revenue"] == Decimal("600.00")
    assert q["deferred_revenue"] == Decimal("5.00") and q["expenses"] == Decimal("1.00")
    q2 = got[(1, dt.date(2025, 2, 1))]
    assert q2["forecast_revenue"] == Decimal("600.00") and q2["hard_revenue"] + q2["soft_revenue"] == Decimal("0.00")
    assert got[(2, dt.date(2023, 11, 1))]["billable_hours"] == Decimal("0.00")
    assert (None, dt.date(2024, 11, 1)) in got


def test_wide_long_round_trip(spark, entries):
    projects = spark.createDataFrame([(1,), (2,), (3,)], "project_id bigint")
    totals = forecast.quarterly_totals(entries, "2024-11-15")
    wide = forecast.to_wide(projects, totals, "2024-11-15")
    assert wide.count() == 3
    long = forecast.to_long(wide, "2024-11-15")
    assert long.count() == 27
    quarters = forecast.wide_quarters("2024-11-15")
    back = long.groupBy("project_id").agg(
        *[F.first(F.when(F.col("quarter_start") == F.lit(d), F.col("hours")), ignorenulls=True).alias(f"hours_{l}")
          for l, d in quarters],
        *[F.first(F.when(F.col("quarter_start") == F.lit(d), F.col("revenue")), ignorenulls=True).alias(f"revenue_{l}")
          for l, d in quarters],
    )
    assert sorted(map(tuple, back.select(*wide.columns).collect())) == sorted(map(tuple, wide.collect()))
    one = {r["quarter_start"]: r["hours"] for r in long.where("project_id = 1").collect()}
    assert one[dt.date(2024, 11, 1)] == Decimal("6.00")


def test_long_keeps_null_cells(spark):
    schema = "project_id bigint, " + ", ".join(
        f"{m}_{l} decimal(28,2)" for m in ("hours", "revenue") for l, _ in forecast.WIDE_LABELS)
    values = [None, Decimal(10), Decimal(12)] + [Decimal(0)] * 6
    wide = spark.createDataFrame([(1, *values, *values)], schema)
    rows = {r["quarter_start"]: r["hours"] for r in forecast.to_long(wide, "2023-03-01").collect()}
    assert rows[dt.date(2022, 11, 1)] is None
    assert rows[dt.date(2023, 2, 1)] == Decimal(10) and rows[dt.date(2023, 5, 1)] == Decimal(12)


def test_last_running_total_equals_estimate(spark, sf001):
    running = plans.forecast_running_totals(spark, sf001)
    last = running.groupBy("project_id").agg(F.max_by("running_hours", "quarter_start").alias("last"))
    eac = plans.forecast_eac(spark, sf001)
    entries = spark.read.parquet(f"{sf001}/project_entries.parquet")
    inside = entries.groupBy("project_id").agg(
        ((F.min("work_date") >= F.lit(plans.SPINE_FIRST)) & (F.max("work_date") < F.lit(dt.date(2027, 2, 1)))).alias("inside")
    )
    joined = last.join(eac, "project_id").join(inside, "project_id", "left").where(F.coalesce("inside", F.lit(True)))
    assert joined.count() > 0
    assert joined.where(F.col("last") != F.col("eac_hours")).count() == 0


def test_parent_attributes_one_level(spark):
    projects = spark.createDataFrame(
        [(1, None, "integration parent", "EMEA"), (2, 1, "integration child", "AMER"),
         (3, 2, "integration child", None), (4, 1, "change order", "APAC"), (5, 99, "integration child", "APAC"),
         (6, 6, "integration child", "AMER")],
        "project_id bigint, parent_id bigint, project_type string, geo string",
    )
    got = {r[0]: (r[1], r[2]) for r in forecast.parent_attributes(projects).collect()}
    assert got == {1: (1, "EMEA"), 2: (1, "EMEA"), 3: (2, "AMER"), 4: (4, "APAC"), 5: (99, "APAC"), 6: (6, "AMER")}


def test_children_are_reported_on_their_parent(spark):
    d = dt.date.fromisoformat
    projects = spark.createDataFrame(
        [(1, None, "implementation", "EMEA", Decimal("2")), (2, 1, "integration child", "AMER", Decimal("2")),
         (3, 1, "integration child", None, Decimal("4")), (4, None, "implementation", "APAC", None)],
        "project_id bigint, parent_id bigint, project_type string, geo string, base_rate decimal(18,6)",
    )
    entries = spark.createDataFrame(
        [
            (1, d("2024-09-02"), "actual", None, True, True, Decimal("10"), Decimal("100"), None, None),  # the parent's own time
            (2, d("2024-09-02"), "actual", None, True, True, Decimal("4"), Decimal("40"), Decimal("8"), None),
            (3, d("2024-09-02"), "actual", None, True, False, Decimal("5"), Decimal("50"), None, Decimal("4")),  # not approved
            (3, d("2024-11-20"), "forecast", "hard", True, None, Decimal("1"), Decimal("20"), None, None),
            (1, d("2024-11-20"), "forecast", "soft", True, None, Decimal("3"), Decimal("60"), None, None),
            (1, d("2027-03-01"), "forecast", "soft", True, None, Decimal("2"), Decimal("30"), None, None),  # past the report
            (4, d("2024-09-02"), "actual", None, True, False, Decimal("7"), Decimal("70"), None, None),
        ],
        ENTRY_SCHEMA,
    )
    sums = forecast.reporting_sums(projects, entries, "2024-11-15")
    got = {(r["parent_child_key"], r["quarter_start"]): r for r in forecast.parent_completion(sums, "2024-11-15").collect()}
    assert len(got) == 18
    before, now = got[1, d("2024-08-01")], got[1, d("2024-11-01")]
    assert (before["billable_hours"], before["eac_hours"], before["percent_complete"]) == (Decimal("4"), Decimal("10"), 0.4)
    assert (before["revenue_usd"], before["expenses_usd"], before["deferred_usd"]) == (20.0, 1.0, 4.0)
    assert (now["running_hours"], now["percent_complete"], now["revenue_usd"]) == (Decimal("8"), 0.8, 35.0)
    assert now["running_deferred_usd"] == 4.0
    alone = got[4, d("2024-08-01")]
    assert (alone["eac_hours"], alone["percent_complete"], alone["revenue_usd"]) == (Decimal("7"), 1.0, 0.0)
    outlook = {r[0]: tuple(r)[1:] for r in forecast.revenue_outlook(sums, "2024-11-15").collect()}
    assert outlook == {1: (0.0, 35.0, 5.0, 15.0), 4: (0.0, 0.0, 0.0, 0.0)}
