"""Project forecast jobs over a folder of raw tables.

Every job takes a Spark session and the folder holding ``projects`` and
``project_entries`` and returns a DataFrame. ``as_of`` fixes "today" for a run so
that reruns agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.functions.dates import as_date, fiscal_quarter_start_of, shift_quarters
from billflow.operators import checks, forecast, forecast_history, hierarchy
from billflow.plans import publish
from billflow.session import lasting_dir, new_run_dir, work_root
from billflow.sources import staging
from billflow.sources.tables import read_table
from billflow.streaming.aggregates import ENTRY_SCHEMA

DEFAULT_AS_OF = dt.date(2024, 11, 15)
SPINE_FIRST = dt.date(2019, 11, 1)
SPINE_LAST = dt.date(2026, 11, 1)


def _projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "projects")


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "project_entries")


def staged_entry_columns(entries: DataFrame) -> DataFrame:
    """What the target of staged entry files holds; ``entered_date`` is the UTC calendar day of entry."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("entered_at") / 86400).cast("int"))
    return entries.select("entry_id", "project_id", "work_date", "kind", "hours", "revenue", day.alias("entered_date"))


def load_staged_entries(spark: SparkSession, stage: str, target: str) -> DataFrame:
    """Append the Parquet entry files in ``stage`` not loaded before to ``target``; return the target's rows."""
    return staging.load_new_table_files(spark, stage, target, ENTRY_SCHEMA, staged_entry_columns)


def forecast_quarterly_totals(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per project and fiscal quarter: hours, bookings, billable figures, deferred revenue, expenses."""
    return forecast.quarterly_totals(_entries(spark, tables_dir), as_of)


def forecast_quarter_spine(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, first=SPINE_FIRST, last=SPINE_LAST
) -> DataFrame:
    """Quarterly totals for every project and every quarter in [first, last], zero-filled."""
    entries = _entries(spark, tables_dir)
    end = shift_quarters(as_date(last), 1)
    in_range = entries.where((F.col("work_date") >= F.lit(as_date(first))) & (F.col("work_date") < F.lit(end)))
    totals = forecast.quarterly_totals(in_range, as_of)
    return forecast.quarter_spine(_projects(spark, tables_dir), totals, first, last)


def forecast_eac(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Billable hours estimate at completion per project."""
    return forecast.estimate_at_completion(_projects(spark, tables_dir), _entries(spark, tables_dir), as_of)


def forecast_eac_history(spark: SparkSession, tables_dir: str, first=dt.date(2020, 2, 1), last=dt.date(2024, 11, 1)) -> DataFrame:
    """Estimate at completion and progress at every quarter start from first to last, from the entries known then."""
    dates = [first]
    while dates[-1] < last:
        dates.append(shift_quarters(dates[-1], 1))
    return forecast_history.estimate_history(_projects(spark, tables_dir), _entries(spark, tables_dir), dates)


def project_budget_runout(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """When each project's hours budget runs out, and what is left of it at the project's end date."""
    return forecast_history.budget_runout(_projects(spark, tables_dir), _entries(spark, tables_dir), as_of)


def forecast_running_totals(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cumulative billable hours and deferred revenue per project over the quarter spine."""
    return forecast.running_totals(forecast_quarter_spine(spark, tables_dir, as_of))


def forecast_percent_complete(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Running billable hours over the estimate at completion, per project and quarter."""
    totals = forecast_quarterly_totals(spark, tables_dir, as_of)
    return forecast.percent_complete(_projects(spark, tables_dir), totals, SPINE_FIRST, SPINE_LAST)


def check_not_greater_than_one(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Percent-complete rows above 1."""
    return checks.not_greater_than_one(forecast_percent_complete(spark, tables_dir, as_of), "percent_complete")


def check_sum_matches(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quarterly rows whose forecast revenue is not hard- plus soft-booked revenue."""
    return checks.sum_matches(
        forecast_quarterly_totals(spark, tables_dir, as_of), "forecast_revenue", ["hard_revenue", "soft_revenue"]
    )


def forecast_parent_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: the key it reports under and its reported region."""
    return forecast.parent_attributes(_projects(spark, tables_dir))


def forecast_parent_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll-up children's hours reported on their parent."""
    return forecast.parent_rollup(_projects(spark, tables_dir), _entries(spark, tables_dir))


def forecast_parent_completion(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Completion, revenue, expenses and deferred revenue per reporting project and quarter, children on their parent."""
    sums = forecast.reporting_sums(_projects(spark, tables_dir), _entries(spark, tables_dir), as_of)
    return forecast.parent_completion(sums, as_of)


def forecast_revenue_outlook(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Revenue still to come per reporting project in USD: this quarter's, its hard-booked part, and all later."""
    sums = forecast.reporting_sums(_projects(spark, tables_dir), _entries(spark, tables_dir), as_of)
    return forecast.revenue_outlook(sums, as_of)


def forecast_usd_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rate per project in contract currency and USD."""
    return forecast.usd_rates(_projects(spark, tables_dir))


def forecast_budget_progress(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Delivered billable hours against budget, and days to the end date."""
    return forecast.budget_progress(_projects(spark, tables_dir), _entries(spark, tables_dir), as_of)


def _window_entries(entries: DataFrame, as_of) -> DataFrame:
    """Entries whose work date falls in the nine quarters of the wide report (pushed to the scan)."""
    quarters = forecast.wide_quarters(as_of)
    start, end = quarters[0][1], shift_quarters(quarters[-1][1], 1)
    return entries.where((F.col("work_date") >= F.lit(start)) & (F.col("work_date") < F.lit(end)))


def forecast_wide(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per project with billable hours and revenue for nine relative quarters."""
    totals = forecast.quarterly_totals(_window_entries(_entries(spark, tables_dir), as_of), as_of)
    return forecast.to_wide(_projects(spark, tables_dir), totals, as_of)


def forecast_long(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The wide forecast turned into one row per project and quarter."""
    return forecast.to_long(forecast_wide(spark, tables_dir, as_of), as_of)


def forecast_geo_quarterly_usd(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Billable hours and USD revenue per reported region and fiscal quarter."""
    return forecast.geo_quarterly_usd(_projects(spark, tables_dir), _entries(spark, tables_dir), as_of)


def project_hierarchy_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: top ancestor, depth, and whether its parent chain loops."""
    return hierarchy.hierarchy_roots(_projects(spark, tables_dir))


def forecast_rollup_multilevel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of nested roll-up children summed on their first non-child ancestor."""
    return hierarchy.multilevel_rollup(_projects(spark, tables_dir), _entries(spark, tables_dir))


# --- checks and publishing ----------------------------------------------------


def forecast_checks() -> list[checks.Check]:
    """The documented forecast checks, bound to the forecast outputs."""
    return [
        checks.Check(
            "not_null_quarterly_project_id",
            "forecast_quarterly_totals",
            checks.ERROR,
            lambda d: checks.not_null(d, "project_id"),
        ),
        checks.Check(
            "unique_long_project_quarter",
            "forecast_long",
            checks.ERROR,
            lambda d: checks.unique(d, ["project_id", "quarter_start"]),
        ),
        checks.Check(
            "not_greater_than_one_percent_complete",
            "forecast_percent_complete",
            checks.ERROR,
            lambda d: checks.not_greater_than_one(d, "percent_complete"),
        ),
        checks.Check(
            "sum_matches_quarterly_revenue",
            "forecast_quarterly_totals",
            checks.ERROR,
            lambda d: checks.sum_matches(d, "forecast_revenue", ["hard_revenue", "soft_revenue"]),
        ),
        checks.Check(
            "not_less_than_zero_entry_hours",
            "project_entries",
            checks.WARN,
            lambda d: d.where(F.col("hours") < 0),
        ),
    ]


def forecast_models(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> dict:
    """The forecast outputs, each derived from the one before, so entries are read once.

    Quarterly totals come first; the wide report, the long report and percent
    complete are functions of the outputs built before them.
    """
    projects = _projects(spark, tables_dir)
    return {
        "forecast_quarterly_totals": forecast_quarterly_totals(spark, tables_dir, as_of),
        "forecast_wide": lambda built: forecast.to_wide(projects, built["forecast_quarterly_totals"], as_of),
        "forecast_long": lambda built: forecast.to_long(built["forecast_wide"], as_of),
        "forecast_percent_complete": lambda built: forecast.percent_complete(
            projects, built["forecast_quarterly_totals"], SPINE_FIRST, SPINE_LAST
        ),
    }


def forecast_check_suite(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The five forecast checks with severity, failures and status.

    Quarterly totals are checkpointed once and every checked output is derived
    from them.
    """
    built: dict[str, DataFrame] = {}
    work_root(spark)
    for name, model in forecast_models(spark, tables_dir, as_of).items():
        df = model(built) if callable(model) else model
        built[name] = df.checkpoint() if name == "forecast_quarterly_totals" else df
    built["project_entries"] = _entries(spark, tables_dir)
    return checks.run_checks(built, forecast_checks())


def project_record_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures and status of the five checks on project records."""
    return checks.run_checks({"projects": read_table(spark, tables_dir, "projects")}, checks.project_record_checks())


def forecast_gated_publish(
    spark: SparkSession,
    tables_dir: str,
    as_of=DEFAULT_AS_OF,
    root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write the forecast outputs, check the written files, publish wide and long only when clean."""
    root = root or lasting_dir(spark, "published")
    return publish.gated_publish(
        spark,
        forecast_models(spark, tables_dir, as_of),
        forecast_checks(),
        root,
        database,
        publish_names=["forecast_wide", "forecast_long"],
        inputs={"project_entries": _entries(spark, tables_dir)},
    )


# --- the documented report tables ----------------------------------------------

REPORT_MEASURES = (
    ("billable_hours", "hours"),
    ("billable_revenue", "revenue"),
    ("hard_hours", "hard_hours"),
    ("soft_hours", "soft_hours"),
    ("hard_revenue", "hard_revenue"),
    ("soft_revenue", "soft_revenue"),
    ("forecast_revenue", "total_revenue"),
)


def project_forecast_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The wide project forecast table: attributes, rates, budget, per-quarter measures, completion.

    One row per project. Per relative quarter (prev, curr, plus1 to plus7): billable
    hours and revenue, hard- and soft-booked hours and revenue, total forecast
    revenue, and percent complete (billable hours to the end of that quarter over
    the estimate at completion). Also actual hours before and in the current
    quarter, the estimate at completion, and ``dt``, when the row was computed.

    Projects that roll up are reported on their parent: the ``reported_`` columns hold its estimate and completion
    with its children's hours, and the columns in USD its revenue still to come. They are NULL on a project that is
    reported on another. Entries are read once, into written sums per project and quarter.
    """
    projects = _projects(spark, tables_dir)
    measures, reporting = forecast.quarter_measures(as_of), forecast.reporting_measures(as_of)
    both = {**measures, **{f"reported_{name}": total for name, total in reporting.items()}}
    folder = new_run_dir(spark, "forecast-report")
    forecast.sum_by_quarter(_entries(spark, tables_dir), both).write.parquet(f"{folder}/sums")
    written = spark.read.parquet(f"{folder}/sums")
    totals = written.select("project_id", "quarter_start", *measures)
    counted = written.select("project_id", "quarter_start", *[F.col(f"reported_{name}").alias(name) for name in reporting])
    forecast.roll_up_quarters(projects, counted, as_of).write.parquet(f"{folder}/reported")
    reported = spark.read.parquet(f"{folder}/reported")
    quarters = forecast.wide_quarters(as_of)
    labels = [label for label, _ in quarters]
    first_quarter, current = quarters[0][1], fiscal_quarter_start_of(as_of)
    q = F.col("quarter_start")
    label_of = F.lit(None).cast("string")
    for label, day in quarters:
        label_of = F.when(q == F.lit(day), F.lit(label)).otherwise(label_of)
    # One row per project and quarter already, so the pivot takes each cell's only value.
    pivoted = (
        totals.where(q.isin(*[d for _, d in quarters]))
        .withColumn("label", label_of)
        .groupBy("project_id")
        .pivot("label", labels)
        .agg(*[F.first(measure).alias(name) for measure, name in REPORT_MEASURES])
    )
    pivoted = pivoted.select(
        "project_id",
        *[F.col(f"{label}_{name}").alias(f"{name}_{label}") for _, name in REPORT_MEASURES for label in labels],
    )
    progress = forecast.parent_completion(reported, as_of).groupBy("parent_child_key").agg(
        F.first("eac_hours").alias("reported_eac_hours"),
        *[F.max(F.when(q == F.lit(day), F.col("percent_complete"))).alias(f"reported_percent_complete_{label}") for label, day in quarters],
    )
    on_parent = progress.join(forecast.revenue_outlook(reported, as_of), "parent_child_key").withColumnRenamed("parent_child_key", "project_id")
    reported_columns = [c for c in on_parent.columns if c != "project_id"]
    overall = totals.groupBy("project_id").agg(
        F.sum("billable_hours").alias("_eac"),
        F.sum(F.when(q < F.lit(first_quarter), F.col("billable_hours"))).alias("_before"),
        F.sum(F.when(q < F.lit(current), F.col("actual_hours"))).alias("actual_hours_past"),
        F.sum(F.when(q == F.lit(current), F.col("actual_hours"))).alias("actual_hours_curr"),
    )
    attrs = forecast.parent_attributes(projects).join(
        forecast.usd_rates(projects).select("project_id", "hourly_rate_usd"), "project_id"
    )
    money = forecast.MONEY
    measure_cols = [f"{name}_{label}" for _, name in REPORT_MEASURES for label in labels]
    eac = F.coalesce(F.col("_eac"), F.lit(0))
    joined = (
        projects.join(attrs, "project_id", "left")
        .join(pivoted, "project_id", "left")
        .join(overall, "project_id", "left")
        .join(on_parent, "project_id", "left")
    )
    running = F.coalesce(F.col("_before"), F.lit(0))
    completion = []
    for label in labels:
        running = running + F.coalesce(F.col(f"hours_{label}"), F.lit(0))
        completion.append(
            F.when(eac != 0, running.cast("double") / eac.cast("double")).alias(f"percent_complete_{label}")
        )
    return joined.select(
        F.current_timestamp().alias("dt"),
        "project_id",
        "parent_id",
        "parent_child_key",
        "reported_geo",
        "project_code",
        "project_name",
        "project_state",
        "project_type",
        "end_date",
        "client_currency",
        "base_rate",
        "hourly_rate",
        "hourly_rate_usd",
        "budget_revenue",
        "budget_hours",
        *[F.coalesce(F.col(c), F.lit(0)).cast(money).alias(c) for c in measure_cols],
        F.coalesce(F.col("actual_hours_past"), F.lit(0)).cast(money).alias("actual_hours_past"),
        F.coalesce(F.col("actual_hours_curr"), F.lit(0)).cast(money).alias("actual_hours_curr"),
        eac.cast(money).alias("eac_hours"),
        *completion,
        *reported_columns,
    )


def project_forecast_unpivoted(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The long project forecast table: one row per project and quarter, attributes repeated."""
    report = project_forecast_report(spark, tables_dir, as_of)
    quarters = forecast.wide_quarters(as_of)
    names = [name for _, name in REPORT_MEASURES] + ["percent_complete", "reported_percent_complete"]
    cells = F.array(
        *[
            F.struct(
                F.lit(label).alias("relative_quarter"),
                F.lit(day).alias("quarter_start"),
                *[F.col(f"{n}_{label}").alias(n) for n in names],
            )
            for label, day in quarters
        ]
    )
    attributes = [
        "dt",
        "project_id",
        "parent_id",
        "parent_child_key",
        "reported_geo",
        "project_code",
        "project_name",
        "project_state",
        "project_type",
        "end_date",
        "client_currency",
        "base_rate",
        "hourly_rate",
        "hourly_rate_usd",
        "budget_revenue",
        "budget_hours",
        "eac_hours",
    ]
    return report.select(*attributes, F.inline(cells))
