"""Approximate profiles of invoice columns for very large tables.

Quantiles use Spark's Greenwald-Khanna based ``percentile_approx`` and distinct
counts HyperLogLog sketches; both merge partial sketches, so
a status holding a third of all rows is still summarised in parallel.

The profile of a month's loads keeps the values at evenly spaced ranks. Two profiles are enough to tell how far the
distributions of a column lie apart, without the rows that they were made from.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranks kept in a profile; the distance between two profiles is right to within twice half a step, and the error of the ranks.
PROFILE_RANKS = 1000


def amount_quantiles(
    invoices: DataFrame,
    group: str = "status",
    column: str = "amount",
    quantiles=(0.5, 0.9, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Per group: exact count of non-NULL values and approximate quantiles.

    Each returned value is one of the group's values; its rank lies within
    ``n / accuracy`` of the requested rank.
    """
    approx = F.percentile_approx(column, list(quantiles), accuracy)
    names = [f"p{round(q * 100)}" for q in quantiles]
    out = invoices.groupBy(group).agg(F.count(column).alias("n"), approx.alias("_q"))
    dtype = invoices.schema[column].dataType
    return out.select(
        group,
        "n",
        *[F.col("_q")[i].cast(dtype).alias(name) for i, name in enumerate(names)],
    )


def distinct_estimates(
    invoices: DataFrame,
    group: str = "status",
    relative_sd: float = 0.01,
) -> DataFrame:
    """Per group: exact rows and estimated distinct organizations and invoice ids."""
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / relative_sd))))

    def estimate(column: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, registers)).cast("double")

    return invoices.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        estimate("organization_id").alias("organizations_estimate"),
        estimate("invoice_id").alias("invoices_estimate"),
    )


def load_profiles(invoices: DataFrame, columns: Sequence[str] = ("amount", "payment_amount")) -> DataFrame:
    """(column_name, run_month, rows, nulls, ranked) for every UTC calendar month in which rows were loaded.

    ``ranked`` holds the values at evenly spaced ranks, each within 1 in 10,000 of its rank, and is NULL without values.
    """
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int")), "month")
    shares = [(k + 0.5) / PROFILE_RANKS for k in range(PROFILE_RANKS)]
    profiles = [
        F.struct(
            F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count_if(F.col(c).isNull()).alias("nulls"),
            F.percentile_approx(F.col(c).cast("double"), shares, 10000).alias("ranked"),
        )
        for c in columns
    ]
    months = invoices.groupBy(month.alias("run_month")).agg(F.array(*profiles).alias("profiles"))
    return months.select("run_month", F.inline("profiles")).select("column_name", "run_month", "rows", "nulls", "ranked")


def distribution_shifts(profiles: DataFrame, least: float = 0.1) -> DataFrame:
    """How far each month's values lie from those of the latest month before it, for each profiled column.

    ``distance`` is the greatest difference between the shares of values up to any one value (Kolmogorov-Smirnov); NULL if
    a month has no value. ``shifted`` is true if it is above ``least`` and above what chance gives once in a hundred times.
    """
    by_month = Window.partitionBy("column_name").orderBy("run_month")
    pairs = (
        profiles.withColumn("n", F.nullif(F.col("rows") - F.col("nulls"), F.lit(0)))
        .withColumn("before", F.lag(F.struct("n", "ranked")).over(by_month)).where("before is not null")
    )
    keys = ["column_name", "run_month"]
    steps = F.concat(
        F.transform("ranked", lambda v: F.struct(v.alias("value"), F.lit(1).alias("step"))),
        F.transform("before.ranked", lambda v: F.struct(v.alias("value"), F.lit(-1).alias("step"))),
    )
    up_to = Window.partitionBy(*keys).orderBy("value")
    distances = (
        pairs.select(*keys, F.inline(steps)).groupBy(*keys, "value").agg(F.sum("step").alias("step"))
        .withColumn("apart", F.abs(F.sum("step").over(up_to)))
        .groupBy(*keys).agg((F.max("apart") / PROFILE_RANKS).alias("distance"))
    )
    chance = 1.63 * F.sqrt(1 / F.col("n") + 1 / F.col("before.n"))
    return pairs.join(distances, keys, "left").select(
        *keys, "rows", "nulls", "distance", ((F.col("distance") > least) & (F.col("distance") > chance)).alias("shifted")
    )
