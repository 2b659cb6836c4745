"""The forecast as it was known at earlier dates, and when budgets run out."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billflow.functions.dates import week_start_sunday
from billflow.operators.forecast import MONEY, RUNNING, is_billable_to_date


def estimate_history(projects: DataFrame, entries: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Each project's estimate at completion at each of ``dates``, from the entries recorded before that date.

    Dates are in order. An entry counts from one date on, once it is recorded and worked, or for the dates between its
    recording and its planned day. So one pass makes at most three changes of an entry, whatever the number of dates,
    and running sums of the changes give every date. Projects have a row from their first entry on.
    """
    known = _dates_up_to(F.col("entered_at"), [F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)) for d in dates])
    worked = _dates_up_to(F.col("work_date"), [F.lit(week_start_sunday(d)) for d in dates])
    hours, none = F.coalesce("hours", F.lit(0)).cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)")

    def change(place: Column, delivered: Column, planned: Column) -> Column:
        return F.struct(place.alias("place"), delivered.alias("delivered"), planned.alias("planned"))

    billable, actual, planned = (F.coalesce(c, F.lit(False)) for c in (F.col("billable"), F.col("kind") == "actual", F.col("kind") == "forecast"))
    changes = F.array(
        change(F.col("known"), none, none),
        F.when(billable & actual, change(F.greatest("known", "worked"), hours, none)),
        F.when(billable & planned & F.expr("known < worked"), change(F.col("known"), none, hours)),
        F.when(billable & planned & F.expr("known < worked"), change(F.col("worked"), none, (-hours).cast("decimal(18,2)"))),
    )
    summed = (
        entries.select("project_id", "billable", "kind", "hours", known.alias("known"), worked.alias("worked"))
        .select("project_id", F.inline(F.array_compact(changes))).where(F.col("place") < len(dates))
        .groupBy("project_id", "place").agg(F.sum("delivered").alias("delivered"), F.sum("planned").alias("planned"))
        .join(projects.select("project_id"), "project_id", "left_semi")
    )
    grid = summed.groupBy("project_id").agg(F.min("place").alias("place")).select("project_id", F.explode(F.sequence("place", F.lit(len(dates) - 1))).alias("place"))
    in_order = Window.partitionBy("project_id").orderBy("place")
    running = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(in_order).cast(MONEY)
    return (
        grid.join(summed, ["project_id", "place"], "left")
        .select("project_id", "place", running("delivered").alias("delivered_hours"), (running("delivered") + running("planned")).cast(MONEY).alias("eac_hours"))
        .select(
            F.array(*map(F.lit, dates))[F.col("place")].alias("quarter_start"), "project_id", "delivered_hours", "eac_hours",
            F.when(F.col("eac_hours") != 0, F.col("delivered_hours").cast("double") / F.when(F.col("eac_hours") != 0, F.col("eac_hours")).cast("double")).alias("percent_complete"),
            (F.col("eac_hours") - F.lag("eac_hours").over(in_order)).cast(RUNNING).alias("eac_change"),
        )
    )


def _dates_up_to(value: Column, dates: Sequence[Column]) -> Column:
    """How many of ``dates`` are at or before ``value``: the place of the first one after it."""
    return reduce(add, [(date <= value).cast("int") for date in dates])


def budget_runout(projects: DataFrame, entries: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The day on which each project's hours exceed its budget, and what is left of it at the end date.

    Hours count as in the estimate at completion. They are summed by day before they are put in order, so a project
    with very many entries has no more rows than days.
    """
    days = entries.where(is_billable_to_date(as_of)).groupBy("project_id", "work_date").agg(F.coalesce(F.sum("hours"), F.lit(0)).alias("hours"))
    used = F.sum("hours").over(Window.partitionBy("project_id").orderBy("work_date"))
    budgets = projects.where("budget_hours > 0").select("project_id", "budget_hours", "end_date")
    found = (
        days.withColumn("used", used).join(budgets, "project_id")
        .groupBy("project_id").agg(
            F.min(F.when(F.col("used") > F.col("budget_hours"), F.col("work_date"))).alias("runs_out_on"),
            F.sum(F.when(F.col("work_date") <= F.col("end_date"), F.col("hours"))).alias("used"),
        )
    )
    left = F.when(F.col("end_date").isNotNull(), F.col("budget_hours") - F.coalesce("used", F.lit(0)))
    return budgets.join(found, "project_id", "left").select(
        "project_id", "budget_hours", "end_date", "runs_out_on", left.cast(RUNNING).alias("left_at_end"),
        F.datediff("end_date", "runs_out_on").cast("bigint").alias("days_short"),
    )
