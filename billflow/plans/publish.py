"""Write, audit, publish: replace published tables only when their checks pass.

A model is first written as a new version under ``{root}/{table}/_versions/``;
the checks then run on the written files, not on a recomputation. Publishing
appends one record per table to ``{root}/_published`` in a single write, so the
tables switch together; readers take each table's latest record. A blocked run
writes no record, so the previous versions stay published. For SQL users each
published table is also a catalog view, switched at the same moment.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from billflow.operators.checks import ERROR, Check, run_checks
from billflow.operators.profiling import load_profiles
from billflow.sources.tables import ensure_database

PUBLISHED_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

CHECK_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def new_version() -> str:
    """A version name that sorts by creation time."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, table: str, version: str) -> str:
    return f"{root.rstrip('/')}/{table}/_versions/{version}"


def write_version(df: DataFrame, root: str, table: str, version: str) -> DataFrame:
    """Write ``df`` as a new version of ``table`` and return the written rows read back."""
    path = version_path(root, table, version)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_published"


def switch_published(
    spark: SparkSession,
    root: str,
    tables: Sequence[str],
    version: str,
    database: str | None = None,
) -> None:
    """Make ``version`` the published version of every table in ``tables`` at once."""
    now = dt.datetime.now(dt.timezone.utc)
    records = [(t, version, version_path(root, t, version), now) for t in tables]
    spark.createDataFrame(records, PUBLISHED_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(root))
    if database:
        ensure_database(spark, database)
        for t, _, path, _ in records:
            spark.sql(f"CREATE OR REPLACE VIEW {database}.{t} AS SELECT * FROM parquet.`{path}`")


def _published_log(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(PUBLISHED_LOG_SCHEMA).parquet(_log_path(root))
    except AnalysisException:  # nothing was published yet
        return spark.createDataFrame([], PUBLISHED_LOG_SCHEMA)


def published_paths(spark: SparkSession, root: str, table: str) -> list[str]:
    """Paths of all versions of the table published so far, the latest last."""
    log = _published_log(spark, root).where(F.col("table_name") == table)
    return [r["path"] for r in log.coalesce(1).orderBy("published_at", "version").collect()]  # a row for each version


def published_path(spark: SparkSession, root: str, table: str) -> str | None:
    """Path of the table's published version, or None before its first publish."""
    log = _published_log(spark, root)
    latest = (
        log.where(F.col("table_name") == table)
        .agg(F.max_by("path", F.struct("published_at", "version")).alias("path"))
        .first()
    )
    return latest["path"] if latest else None


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The published rows of ``table``, or None when it was never published."""
    path = published_path(spark, root, table)
    return spark.read.parquet(path) if path else None


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    table: str,
    database: str | None = None,
) -> DataFrame:
    """Replace the published ``table`` as a whole with the rows of ``df``; return it read back.

    Values are stored, so expressions such as day differences are frozen at
    publish time. Publishing again replaces the table, never doubles it.
    """
    version = new_version()
    write_version(df, root, table, version)
    switch_published(spark, root, [table], version, database)
    return read_published(spark, root, table)


def gated_publish(
    spark: SparkSession,
    models: Mapping[str, DataFrame | Callable[[Mapping[str, DataFrame]], DataFrame]],
    checks: Sequence[Check],
    root: str,
    database: str | None = None,
    version: str | None = None,
    publish_names: Sequence[str] | None = None,
    inputs: Mapping[str, DataFrame] | None = None,
    gating: Sequence[str] | None = None,
) -> DataFrame:
    """Write new versions of ``models``, check them, and publish only if no error check fails.

    A model may be a function of the models written before it, so later models
    are derived from the written files instead of recomputed from raw input.
    ``publish_names`` limits which written models are published (default: all);
    ``inputs`` adds unwritten models, such as raw tables, that checks may read.
    ``gating`` names the checks that may block (default: all); the others are
    evaluated in the same job and reported, but never block.
    Returns one row per check with ``published`` (the same on every row). Warnings
    never block; when blocked, every previously published table stays as it was.
    """
    version = version or new_version()
    written: dict[str, DataFrame] = {}
    for name, model in models.items():
        df = model(written) if callable(model) else model
        written[name] = write_version(df, root, name, version)
    results = [r.asDict() for r in run_checks({**(inputs or {}), **written}, checks).collect()]
    gate = set(gating) if gating is not None else {c.name for c in checks}
    blocked = any(r["check_name"] in gate and r["severity"] == ERROR and r["status"] == "fail" for r in results)
    if not blocked:
        switch_published(spark, root, list(publish_names or models), version, database)
    ordered = {c.name: i for i, c in enumerate(checks)}
    results.sort(key=lambda r: ordered[r["check_name"]])
    schema = T.StructType(list(CHECK_RESULT_SCHEMA.fields) + [T.StructField("published", T.BooleanType())])
    rows = [tuple(r[f.name] for f in CHECK_RESULT_SCHEMA.fields) + (not blocked,) for r in results]
    return spark.createDataFrame(rows, schema)


CHECK_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("run_at", T.TimestampType()),
    ]
    + list(CHECK_RESULT_SCHEMA.fields)
)


def append_check_history(results: DataFrame, history_path: str, run_id: str, run_at: dt.datetime) -> DataFrame:
    """Append a run's check results, tagged with run id and time, partitioned by run date.

    Earlier rows are never touched, also those of an earlier run with the same id. Returns the rows appended.
    """
    if run_at.tzinfo is None:
        run_at = run_at.replace(tzinfo=dt.timezone.utc)
    run_date = run_at.astimezone(dt.timezone.utc).date()
    tagged = results.select(
        F.lit(run_id).alias("run_id"),
        F.lit(run_date).alias("run_date"),
        F.lit(run_at).cast("timestamp").alias("run_at"),
        *[F.col(f.name) for f in CHECK_RESULT_SCHEMA.fields],
    )
    spark = results.sparkSession
    appended = spark.createDataFrame(tagged.collect(), CHECK_HISTORY_SCHEMA)  # a row for each check
    appended.write.mode("append").partitionBy("run_date").parquet(history_path)
    return appended


def record_load_profiles(spark: SparkSession, invoices: DataFrame, path: str) -> DataFrame:
    """Keep a profile of each month's loads under ``path``; return those of all months so far.

    Rows arrive with the time of their load, so months before the last one kept are complete: only rows
    from that month on are read, and its profile is made anew.
    """
    known = read_load_profiles(spark, path)
    if known is not None:
        start = known.agg(F.max("run_month")).first()[0]
        if start:
            invoices = invoices.where(F.col("loaded_at") >= F.lit(dt.datetime(start.year, start.month, 1, tzinfo=dt.timezone.utc)))
    profiles = load_profiles(invoices).withColumn("recorded_at", F.lit(dt.datetime.now(dt.timezone.utc)))
    profiles.coalesce(1).write.mode("append").parquet(path)  # two rows for each month
    return read_load_profiles(spark, path)


def read_load_profiles(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest profile of each column and month, or None before the first run."""
    try:
        kept = spark.read.parquet(path)
    except AnalysisException:
        return None
    latest = F.max_by(F.struct("rows", "nulls", "ranked"), "recorded_at").alias("latest")
    return kept.groupBy("column_name", "run_month").agg(latest).select("column_name", "run_month", "latest.*")
