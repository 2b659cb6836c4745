"""Tables that hold each record once while newer rows keep arriving.

Records are dealt into parts by number, a million neighbouring keys each. A batch of rows is merged into the parts that
it touches, and only those are written anew, each to a folder of the batch; a record in ``parts`` then makes them
count. New records mostly have new numbers, so a batch touches few parts however large the table is. Which row of a record
counts doesn't depend on the batch that brought it: batches may come in any order, and a batch that is repeated after a
failure changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

KEYS_PER_PART = 1_000_000
PARTS_SCHEMA = "batch_id bigint, part bigint, path string, recorded_at timestamp"


def batch_folder(root: str, batch_id: int) -> str:
    """A fresh folder for what one attempt at a batch writes."""
    return f"{root.rstrip('/')}/batches/{batch_id:012d}-{uuid.uuid4().hex}"


def recorded_folders(spark: SparkSession, root: str, before: int | None = None) -> dict[int | None, str]:
    """The folder that holds each part now, or as batches before ``before`` left it."""
    try:
        parts = spark.read.schema(PARTS_SCHEMA).parquet(f"{root.rstrip('/')}/parts")
    except AnalysisException:
        return {}
    if before is not None:
        parts = parts.where(F.col("batch_id") < before)
    latest = parts.groupBy("part").agg(F.max_by("path", F.struct("batch_id", "recorded_at")).alias("path"))
    return {row["part"]: row["path"] for row in latest.collect()}


def merge_batch(
    rows: DataFrame, root: str, batch_id: int, key: str, newest: Sequence[str], folder: str | None = None,
    summary: Callable[[DataFrame], DataFrame] | None = None, within: Sequence[str] = (),
) -> None:
    """Merge a batch into the table under ``root``: of all rows with the same ``key`` that greatest in ``newest`` stays.

    ``key`` is a whole number and never missing; missing values of ``newest`` are the smallest. ``summary`` makes a
    second table from the rows of the parts written; it must keep their column ``part``. With ``within``, a record is a
    ``key`` together with the values of these columns.
    """
    spark, folder = rows.sparkSession, folder or batch_folder(root, batch_id)
    new = rows.withColumn("part", F.floor(F.col(key) / KEYS_PER_PART))
    held, known = recorded_folders(spark, root, before=batch_id), None
    if held:
        touched = _parts(new)
        if not touched:
            return
        known = _read(spark, {part: held[part] for part in touched if part in held}, "rows")
    merged = new if known is None else known.withColumn("part", F.floor(F.col(key) / KEYS_PER_PART)).unionByName(new)
    order = Window.partitionBy("part", key, *within).orderBy(*[F.desc_nulls_last(c) for c in newest])
    merged = merged.repartition("part").withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")
    merged.write.partitionBy("part").parquet(f"{folder}/rows")
    if not held:  # the first batch can be a whole table, and is only computed once; its parts are the folders written
        files = spark.read.schema(merged.schema).parquet(f"{folder}/rows").inputFiles()
        touched = sorted({int(file.split("/")[-2].removeprefix("part=")) for file in files})
        if not touched:
            return
    if summary is not None:
        # One task takes a part whole, so that the number of files grows with the parts and not with parts times tasks.
        summary(spark.read.parquet(f"{folder}/rows").repartition("part")).write.partitionBy("part").parquet(f"{folder}/summary")
    now = dt.datetime.now(dt.timezone.utc)
    records = spark.createDataFrame([(batch_id, part, folder, now) for part in touched], PARTS_SCHEMA)
    records.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/parts")


def _parts(rows: DataFrame) -> list[int]:
    return [row["part"] for row in rows.select("part").distinct().collect()]


def _read(spark: SparkSession, folders: dict[int, str], table: str) -> DataFrame | None:
    return spark.read.parquet(*[f"{path}/{table}/part={part}" for part, path in sorted(folders.items())]) if folders else None


def read_held(spark: SparkSession, root: str, table: str = "rows") -> DataFrame | None:
    """The held records, or with ``table="summary"`` the summaries of their parts; None before the first batch."""
    return _read(spark, recorded_folders(spark, root), table)
