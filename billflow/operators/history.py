"""History of records that are loaded again whenever they change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_versions(latest: DataFrame, loads: DataFrame, key: str, loaded_at: str) -> DataFrame:
    """What more loads make of the latest versions: those versions, closed where a new one replaces them, and the new ones.

    ``latest`` holds one version of each record with ``valid_from`` and ``last_load``, the time of its last load so
    far. A load equal to the one before it in all but its time adds no version, and neither does one
    from before ``last_load``, so loads may be given again. A version ends (``valid_to``) when the next begins.
    A record has few loads, so rows spread evenly over its key.
    """
    states = [c for c in loads.columns if c not in (key, loaded_at)]
    known = latest.select(key, *states, F.col("valid_from").alias("at"), "last_load")
    in_order = Window.partitionBy(key).orderBy("at")
    record = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)  # in order too, so rows are sorted once
    return (
        known.unionByName(loads.withColumnRenamed(loaded_at, "at"), allowMissingColumns=True)
        .withColumn("seen", F.max("last_load").over(record))
        .where("last_load is not null or seen is null or at > seen")
        .withColumn("last_load", F.max(F.greatest("at", "seen")).over(record))
        .withColumn("state", F.struct(*states))
        .withColumn("before", F.lag("state").over(in_order))
        .where(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before")))
        .select(key, *states, F.col("at").alias("valid_from"), F.lead("at").over(in_order).alias("valid_to"), "last_load")
    )
