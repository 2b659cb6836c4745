"""Project forecast: quarterly hours and revenue, estimate at completion, roll-ups.

Entries (actual time and forecast bookings) are always aggregated per project
before they meet project attributes, so the join sees one row per project or per
project and quarter, never one per entry; a project holding a large share of all
entries is reduced by map-side partial aggregation first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billflow.functions.dates import (
    as_date,
    fiscal_quarter_start,
    fiscal_quarter_start_of,
    shift_quarters,
    week_start_sunday,
)

MONEY = "decimal(28,2)"
RUNNING = "decimal(38,2)"

# Project types whose hours roll up to their parent project.
ROLLUP_CHILD_TYPES = ("integration child",)

QUARTER_MEASURES = (
    "actual_hours",
    "forecast_hours",
    "hard_hours",
    "soft_hours",
    "hard_revenue",
    "soft_revenue",
    "forecast_revenue",
    "billable_hours",
    "billable_revenue",
    "deferred_revenue",
    "expenses",
)

# Relative quarter labels of the wide report and their offsets from the current quarter.
WIDE_LABELS = (
    ("prev", -1),
    ("curr", 0),
    ("plus1", 1),
    ("plus2", 2),
    ("plus3", 3),
    ("plus4", 4),
    ("plus5", 5),
    ("plus6", 6),
    ("plus7", 7),
)


def _sum_where(condition: Column, value: str) -> Column:
    """Sum of ``value`` over rows meeting ``condition``; NULLs skipped, 0 when none."""
    return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0)).cast(MONEY)


def is_billable_to_date(as_of: dt.date | str) -> Column:
    """Billable actuals before the week of ``as_of`` and billable forecast from it on.

    The cutoff is the Sunday on or before ``as_of``.
    """
    cutoff = F.lit(week_start_sunday(as_of))
    kind, day = F.col("kind"), F.col("work_date")
    return (F.col("billable") == F.lit(True)) & (
        ((kind == "actual") & (day < cutoff)) | ((kind == "forecast") & (day >= cutoff))
    )


def quarter_measures(as_of: dt.date | str) -> dict[str, Column]:
    """The eleven hour, revenue and cost measures of entries, as sums by name."""
    kind, booking = F.col("kind"), F.col("booking")
    actual, forecast = kind == "actual", kind == "forecast"
    billable = is_billable_to_date(as_of)
    return {
        "actual_hours": _sum_where(actual, "hours"),
        "forecast_hours": _sum_where(forecast, "hours"),
        "hard_hours": _sum_where(forecast & (booking == "hard"), "hours"),
        "soft_hours": _sum_where(forecast & (booking == "soft"), "hours"),
        "hard_revenue": _sum_where(forecast & (booking == "hard"), "revenue"),
        "soft_revenue": _sum_where(forecast & (booking == "soft"), "revenue"),
        "forecast_revenue": _sum_where(forecast, "revenue"),
        "billable_hours": _sum_where(billable, "hours"),
        "billable_revenue": _sum_where(billable, "revenue"),
        "deferred_revenue": _sum_where(F.lit(True), "deferred_revenue"),
        "expenses": _sum_where(F.lit(True), "expenses"),
    }


def sum_by_quarter(entries: DataFrame, measures: dict[str, Column], first_month: int = 2) -> DataFrame:
    """Per project and fiscal quarter, the given sums over its entries."""
    return (
        entries.withColumn("quarter_start", fiscal_quarter_start(F.col("work_date"), first_month))
        .groupBy("project_id", "quarter_start")
        .agg(*[total.alias(name) for name, total in measures.items()])
    )


def quarterly_totals(entries: DataFrame, as_of: dt.date | str, first_month: int = 2) -> DataFrame:
    """Per project and fiscal quarter: the eleven hour, revenue and cost measures."""
    return sum_by_quarter(entries, quarter_measures(as_of), first_month)


def quarter_spine(
    projects: DataFrame,
    totals: DataFrame,
    first_quarter: dt.date | str,
    last_quarter: dt.date | str,
) -> DataFrame:
    """A row for every project and every quarter from first to last, measures zero-filled.

    The quarters are generated per project row (no cross join), then the totals
    are joined on project and quarter.
    """
    grid = projects.select(
        "project_id",
        F.explode(
            F.sequence(F.lit(as_date(first_quarter)), F.lit(as_date(last_quarter)), F.expr("INTERVAL 3 MONTHS"))
        ).alias("quarter_start"),
    )
    joined = grid.join(totals, ["project_id", "quarter_start"], "left")
    return joined.select(
        "project_id",
        "quarter_start",
        *[F.coalesce(F.col(m), F.lit(0)).cast(MONEY).alias(m) for m in QUARTER_MEASURES],
    )


def running_totals(spine: DataFrame) -> DataFrame:
    """Cumulative billable hours and deferred revenue per project, in quarter order."""
    to_date = Window.partitionBy("project_id").orderBy("quarter_start").rowsBetween(Window.unboundedPreceding, 0)
    return spine.select(
        "project_id",
        "quarter_start",
        "billable_hours",
        F.sum("billable_hours").over(to_date).cast(RUNNING).alias("running_hours"),
        "deferred_revenue",
        F.sum("deferred_revenue").over(to_date).cast(RUNNING).alias("running_deferred_revenue"),
    )


def estimate_at_completion(projects: DataFrame, entries: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per project: billable actuals before the current week plus billable forecast from it on."""
    billable = entries.where(is_billable_to_date(as_of)).groupBy("project_id").agg(
        F.sum("hours").alias("eac")
    )
    return projects.select("project_id").join(billable, "project_id", "left").select(
        "project_id",
        F.lit(week_start_sunday(as_of)).alias("cutoff"),
        F.coalesce(F.col("eac"), F.lit(0)).cast(MONEY).alias("eac_hours"),
    )


def percent_complete(
    projects: DataFrame, totals: DataFrame, first_quarter: dt.date | str, last_quarter: dt.date | str
) -> DataFrame:
    """Running billable hours over the estimate at completion, per project and quarter from first to last.

    Not clamped, NULL for a zero estimate. A project's billable hours summed over all its quarters are its
    estimate, also where they lie outside the quarters shown, so both come from one pass over the totals.
    """
    quarters = F.sequence(F.lit(as_date(first_quarter)), F.lit(as_date(last_quarter)), F.expr("INTERVAL 3 MONTHS"))
    grid = projects.select("project_id", F.explode(quarters).alias("quarter_start"), F.lit(True).alias("shown"))
    whole = Window.partitionBy("project_id")
    to_date = whole.orderBy("quarter_start").rowsBetween(Window.unboundedPreceding, 0)
    running = F.coalesce(F.sum(F.when(F.col("shown"), F.col("hours"))).over(to_date), F.lit(0)).cast(RUNNING)
    eac = F.coalesce(F.sum("hours").over(whole), F.lit(0)).cast(MONEY)
    return (
        totals.select("project_id", "quarter_start", "billable_hours")
        .unionByName(grid, allowMissingColumns=True)
        .groupBy("project_id", "quarter_start")
        .agg(F.sum("billable_hours").alias("hours"), F.max("shown").alias("shown"))
        .select("project_id", "quarter_start", "shown", running.alias("running_hours"), eac.alias("eac_hours"))
        .where("shown")
        .select(
            "project_id",
            "quarter_start",
            "running_hours",
            "eac_hours",
            F.when(
                F.col("eac_hours") != 0,
                F.col("running_hours").cast("double") / F.col("eac_hours").cast("double"),
            ).alias("percent_complete"),
        )
    )


def wide_quarters(as_of: dt.date | str, first_month: int = 2) -> list[tuple[str, dt.date]]:
    """(label, quarter start) for the previous, current and next seven fiscal quarters."""
    current = fiscal_quarter_start_of(as_of, first_month)
    return [(label, shift_quarters(current, offset)) for label, offset in WIDE_LABELS]


def to_wide(projects: DataFrame, totals: DataFrame, as_of: dt.date | str, first_month: int = 2) -> DataFrame:
    """One row per project with billable hours and revenue per relative quarter as columns.

    A pivot with a fixed list of nine quarters, written as conditional sums so no
    distinct-value pass is needed; quarters outside the nine are filtered first.
    """
    quarters = wide_quarters(as_of, first_month)
    q = F.col("quarter_start")
    relevant = totals.where(q.isin(*[d for _, d in quarters]))
    pivoted = relevant.groupBy("project_id").agg(
        *[F.sum(F.when(q == F.lit(d), F.col("billable_hours"))).alias(f"hours_{label}") for label, d in quarters],
        *[F.sum(F.when(q == F.lit(d), F.col("billable_revenue"))).alias(f"revenue_{label}") for label, d in quarters],
    )
    measures = [f"hours_{label}" for label, _ in quarters] + [f"revenue_{label}" for label, _ in quarters]
    return projects.select("project_id").join(pivoted, "project_id", "left").select(
        "project_id", *[F.coalesce(F.col(m), F.lit(0)).cast(MONEY).alias(m) for m in measures]
    )


def to_long(wide: DataFrame, as_of: dt.date | str, first_month: int = 2) -> DataFrame:
    """Turn the wide report's relative-quarter columns into rows with a quarter date.

    NULL values are kept as rows.
    """
    quarters = wide_quarters(as_of, first_month)
    cells = F.array(
        *[
            F.struct(
                F.lit(d).alias("quarter_start"),
                F.col(f"hours_{label}").alias("hours"),
                F.col(f"revenue_{label}").alias("revenue"),
            )
            for label, d in quarters
        ]
    )
    return wide.select("project_id", F.inline(cells))


def usd_rates(projects: DataFrame) -> DataFrame:
    """Hourly rate in contract currency and in USD (``base_rate`` is currency units per USD)."""
    rate, base = F.col("hourly_rate"), F.col("base_rate")
    return projects.select(
        "project_id",
        "client_currency",
        "hourly_rate",
        "base_rate",
        F.when(base != 0, rate.cast("double") / base.cast("double")).alias("hourly_rate_usd"),
    )


def budget_progress(projects: DataFrame, entries: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Billable actual hours to date against budgeted hours, and days until the end date."""
    day = F.lit(as_date(as_of))
    delivered = (
        entries.where(
            (F.col("kind") == "actual") & (F.col("billable") == F.lit(True)) & (F.col("work_date") <= day)
        )
        .groupBy("project_id")
        .agg(F.sum("hours").alias("delivered"))
    )
    budget = F.col("budget_hours")
    delivered_hours = F.coalesce(F.col("delivered"), F.lit(0)).cast(MONEY)
    return (
        projects.select("project_id", "budget_hours", "end_date")
        .join(delivered, "project_id", "left")
        .select(
            "project_id",
            "budget_hours",
            delivered_hours.alias("delivered_hours"),
            F.when(budget != 0, delivered_hours.cast("double") / budget.cast("double")).alias("budget_used"),
            F.datediff(F.col("end_date"), day).cast("bigint").alias("days_to_expiry"),
        )
    )


def parent_attributes(projects: DataFrame, child_types=ROLLUP_CHILD_TYPES) -> DataFrame:
    """Per project, the key it reports under and its reported region (one level only)."""
    is_child = F.col("p.project_type").isin(*child_types) & F.col("p.parent_id").isNotNull()
    parents = projects.select(F.col("project_id").alias("parent_key"), F.col("geo").alias("parent_geo"))
    joined = projects.alias("p").join(parents, F.col("p.parent_id") == F.col("parent_key"), "left")
    return joined.select(
        F.col("p.project_id").alias("project_id"),
        F.when(is_child, F.col("p.parent_id")).otherwise(F.col("p.project_id")).alias("parent_child_key"),
        F.when(is_child & F.col("parent_geo").isNotNull(), F.col("parent_geo"))
        .otherwise(F.col("p.geo"))
        .alias("reported_geo"),
    )


def entry_rollup_measures(entries: DataFrame) -> DataFrame:
    """Per project: approved billable actual hours and billable forecast hours."""
    billable = F.col("billable") == F.lit(True)
    return entries.groupBy("project_id").agg(
        F.sum(F.when((F.col("kind") == "actual") & billable & (F.col("approved") == F.lit(True)), F.col("hours"))).alias(
            "actual_hours"
        ),
        F.sum(F.when((F.col("kind") == "forecast") & billable, F.col("hours"))).alias("forecast_hours"),
    )


def parent_rollup(projects: DataFrame, entries: DataFrame, child_types=ROLLUP_CHILD_TYPES) -> DataFrame:
    """Roll-up children reported on their parent key.

    Children's approved billable actual hours, children's and the parent's own
    billable forecast hours, and the number of children.
    """
    keys = parent_attributes(projects, child_types)
    per_project = keys.join(entry_rollup_measures(entries), "project_id", "left")
    child = F.col("project_id") != F.col("parent_child_key")
    return per_project.groupBy("parent_child_key").agg(
        F.count_if(child).alias("children"),
        _sum_where(child, "actual_hours").alias("rolled_actual_hours"),
        _sum_where(F.lit(True), "forecast_hours").alias("rolled_forecast_hours"),
    )


def geo_quarterly_usd(
    projects: DataFrame,
    entries: DataFrame,
    as_of: dt.date | str,
    child_types=ROLLUP_CHILD_TYPES,
    first_month: int = 2,
) -> DataFrame:
    """Billable hours and billable revenue in USD per reported region and fiscal quarter.

    Entries are first summed per project and quarter; revenue is converted with the
    project's own base rate, which is constant per project, so converting the
    project-quarter sum equals summing converted entries.
    """
    per_project_quarter = (
        entries.where(is_billable_to_date(as_of))
        .withColumn("quarter_start", fiscal_quarter_start(F.col("work_date"), first_month))
        .groupBy("project_id", "quarter_start")
        .agg(F.sum("hours").alias("hours"), F.sum("revenue").alias("revenue"))
    )
    attrs = parent_attributes(projects, child_types).join(
        projects.select("project_id", "base_rate"), "project_id"
    )
    joined = per_project_quarter.join(attrs, "project_id", "inner")
    base = F.col("base_rate")
    usd = F.when(base != 0, F.col("revenue").cast("double") / base.cast("double"))
    return joined.groupBy("reported_geo", "quarter_start").agg(
        F.sum("hours").cast(MONEY).alias("billable_hours"),
        F.sum(usd).alias("billable_revenue_usd"),
    )


def reporting_measures(as_of: dt.date | str) -> dict[str, Column]:
    """What reporting projects are summed up from: counted actuals and forecasts, expenses and deferred revenue."""
    kind, counted = F.col("kind"), is_billable_to_date(as_of)
    parts = {
        "actual": counted & (kind == "actual"),
        "approved": counted & (kind == "actual") & (F.col("approved") == F.lit(True)),
        "forecast": counted & (kind == "forecast"),
        "hard": counted & (kind == "forecast") & (F.col("booking") == "hard"),
    }
    return {
        **{f"{part}_{value}": _sum_where(cond, value) for part, cond in parts.items() for value in ("hours", "revenue")},
        "expenses": _sum_where(F.lit(True), "expenses"),
        "deferred": _sum_where(F.lit(True), "deferred_revenue"),
    }


def reporting_sums(projects: DataFrame, entries: DataFrame, as_of: dt.date | str, child_types=ROLLUP_CHILD_TYPES) -> DataFrame:
    """Hours and USD amounts per reporting project and fiscal quarter; see :func:`roll_up_quarters`."""
    return roll_up_quarters(projects, sum_by_quarter(entries, reporting_measures(as_of)), as_of, child_types)


def roll_up_quarters(projects: DataFrame, sums: DataFrame, as_of: dt.date | str, child_types=ROLLUP_CHILD_TYPES) -> DataFrame:
    """Hours and USD amounts per reporting project and fiscal quarter, roll-up children on their parent.

    ``sums`` has the :func:`reporting_measures` of each project and quarter.
    Actual hours of a parent with children are the children's approved ones; a project that stands alone
    counts all of its own. ``hours`` and ``revenue`` hold billable actuals up to the week of ``as_of`` and forecasts
    from it on, ``forecast_*`` the forecast part. Each of the nine quarters around ``as_of`` has a row for every
    reporting project; ``expenses`` and ``deferred`` hold all entries. An amount without a usable base rate is left out.
    """
    per_project = sums.where("quarter_start is not null")
    members = parent_attributes(projects, child_types).join(projects.select("project_id", "base_rate"), "project_id")
    members = members.withColumn("is_child", F.col("project_id") != F.col("parent_child_key"))
    quarters = F.explode(F.array(*[F.lit(day) for _, day in wide_quarters(as_of)]))
    grid = members.groupBy("parent_child_key").agg(F.max("is_child").alias("has_children")).withColumn("quarter_start", quarters)

    def usd(amount: str) -> Column:
        return F.when(F.col("base_rate") != 0, F.col(amount).cast("double") / F.col("base_rate").cast("double"))

    child, money = F.col("is_child"), ("forecast_revenue", "hard_revenue", "expenses", "deferred")
    sums = members.join(per_project, "project_id").groupBy("parent_child_key", "quarter_start").agg(
        F.sum("actual_hours").alias("own_hours"),
        F.sum(F.when(child, F.col("approved_hours"))).alias("child_hours"),
        F.sum("forecast_hours").alias("forecast_hours"),
        F.sum(usd("actual_revenue")).alias("own_revenue"),
        F.sum(F.when(child, usd("approved_revenue"))).alias("child_revenue"),
        *[F.sum(usd(name)).alias(name) for name in money],
    )
    whole = Window.partitionBy("parent_child_key")
    rows = (
        sums.unionByName(grid, allowMissingColumns=True)
        .groupBy("parent_child_key", "quarter_start")
        .agg(F.max("has_children").alias("has_children"), *[F.max(c).alias(c) for c in sums.columns[2:]])
        .withColumn("has_children", F.max("has_children").over(whole))
        .na.fill(0, [c for c in sums.columns[2:]])
    )

    def with_actuals(value: str) -> Column:
        actual = F.when(F.col("has_children"), F.col(f"child_{value}")).otherwise(F.col(f"own_{value}"))
        return (actual + F.col(f"forecast_{value}")).alias(value)

    return rows.select(
        "parent_child_key", "quarter_start", with_actuals("hours"), with_actuals("revenue"), "forecast_hours", *money
    )


def parent_completion(sums: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Completion and USD amounts of each reporting project in the nine quarters around ``as_of``, from its sums."""
    whole = Window.partitionBy("parent_child_key")
    to_date = whole.orderBy("quarter_start").rowsBetween(Window.unboundedPreceding, 0)
    running, total = F.col("running_hours"), F.col("eac_hours")
    return (
        sums.withColumn("running_hours", F.sum("hours").over(to_date).cast(RUNNING))
        .withColumn("eac_hours", F.sum("hours").over(whole).cast(MONEY))
        .withColumn("running_deferred_usd", F.sum("deferred").over(to_date))
        .where(F.col("quarter_start").isin(*[day for _, day in wide_quarters(as_of)]))
        .select(
            "parent_child_key",
            "quarter_start",
            F.col("hours").cast(MONEY).alias("billable_hours"),
            "running_hours",
            "eac_hours",
            F.when(total != 0, running.cast("double") / total.cast("double")).alias("percent_complete"),
            F.col("revenue").alias("revenue_usd"),
            F.col("expenses").alias("expenses_usd"),
            F.col("deferred").alias("deferred_usd"),
            "running_deferred_usd",
        )
    )


def revenue_outlook(sums: DataFrame, as_of: dt.date | str) -> DataFrame:
    """USD revenue still to come per reporting project: in the quarter of ``as_of`` and after it."""
    current = F.lit(fiscal_quarter_start_of(as_of))
    now, later = F.col("quarter_start") == current, F.col("quarter_start") > current

    def total(when: Column, value: str, name: str) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(value))), F.lit(0.0)).alias(name)

    return sums.groupBy("parent_child_key").agg(
        total(now, "deferred", "deferred_usd"),
        total(now, "forecast_revenue", "remaining_usd"),
        total(now, "hard_revenue", "remaining_hard_usd"),
        total(later, "forecast_revenue", "future_usd"),
    )
