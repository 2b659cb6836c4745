"""The wide project forecast report agrees with the forecast building blocks it summarises."""

from __future__ import annotations

from pyspark.sql import functions as F

from billflow.operators import forecast as ops
from billflow.plans import forecast


def test_report_matches_wide_and_completion(spark, sf001):
    report = forecast.project_forecast_report(spark, sf001)
    wide = forecast.forecast_wide(spark, sf001)
    assert report.count() == wide.count()
    hours = [c for c in wide.columns if c != "project_id"]
    diff = report.select("project_id", *hours).exceptAll(wide.select("project_id", *hours))
    assert diff.count() == 0

    quarters = dict(ops.wide_quarters(forecast.DEFAULT_AS_OF))
    pc = forecast.forecast_percent_complete(spark, sf001).where(F.col("quarter_start") == F.lit(quarters["curr"]))
    joined = report.select("project_id", "percent_complete_curr", "eac_hours").join(
        pc.select("project_id", "percent_complete", F.col("eac_hours").alias("eac")), "project_id"
    )
    assert joined.where(F.col("eac_hours") != F.col("eac")).count() == 0
    mismatched = joined.where(
        ~F.coalesce(F.abs(F.col("percent_complete_curr") - F.col("percent_complete")) < 1e-9,
                    F.col("percent_complete_curr").isNull() & F.col("percent_complete").isNull())
    )
    assert mismatched.count() == 0


def test_unpivoted_has_nine_rows_per_project(spark, sf001):
    long = forecast.project_forecast_unpivoted(spark, sf001)
    per_project = long.groupBy("project_id").count()
    assert per_project.where("count != 9").count() == 0
    assert per_project.count() == spark.read.parquet(f"{sf001}/projects.parquet").count()


def test_children_are_reported_on_their_parent(spark, sf001):
    report = forecast.project_forecast_report(spark, sf001)
    outlook = forecast.forecast_revenue_outlook(spark, sf001)
    plus1 = F.lit(dict(ops.wide_quarters(forecast.DEFAULT_AS_OF))["plus1"])
    completion = forecast.forecast_parent_completion(spark, sf001).where(F.col("quarter_start") == plus1)
    amounts = ["deferred_usd", "remaining_usd", "remaining_hard_usd", "future_usd"]
    rounded = lambda rows, *names: {(r[0], *(x if x is None else round(float(x), 6) for x in r[1:])) for r in rows.select(*names).collect()}
    shown = report.where("reported_eac_hours is not null")
    known = report.select(F.col("project_id").alias("parent_child_key"))  # a parent may be missing from the projects
    completion = completion.select("parent_child_key", "eac_hours", "percent_complete")
    expected = completion.join(outlook, "parent_child_key").join(known, "parent_child_key")
    found = rounded(shown, "project_id", "reported_eac_hours", "reported_percent_complete_plus1", *amounts)
    assert found and found == rounded(expected, "parent_child_key", "eac_hours", "percent_complete", *amounts)
