"""Parent chains of projects: top ancestors, depths, loops and multi-level roll-ups.

Chains are resolved by pointer jumping: every project keeps a pointer to an
ancestor and the number of links to it, and each round replaces the pointer by
the pointer's own pointer, doubling the distance covered. A chain of length L is
resolved in about log2(L) rounds, each one distributed join. A round that resolves
no new project means every project still open leads into a loop. Each round's
state is checkpointed to the shared checkpoint folder, so the plan stays short
and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.operators.forecast import ROLLUP_CHILD_TYPES, _sum_where, entry_rollup_measures
from billflow.session import work_root


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow ``next_id`` links from every ``id`` to the end of its chain.

    ``links`` has one row per node: ``id`` and ``next_id``, NULL where the chain
    stops. Returns ``id, root_id, depth, in_cycle``; ``root_id`` and ``depth`` are
    NULL for nodes whose chain loops.
    """
    spark = links.sparkSession
    work_root(spark)
    state = links.select(
        "id",
        F.coalesce("next_id", "id").alias("anc"),
        F.when(F.col("next_id").isNull(), 0).otherwise(1).cast("bigint").alias("depth"),
        F.col("next_id").isNull().alias("done"),
    ).checkpoint()
    open_count = state.where(~F.col("done")).count()
    while open_count > 0:
        ahead = state.select(
            F.col("id").alias("a_id"),
            F.col("anc").alias("a_anc"),
            F.col("depth").alias("a_depth"),
            F.col("done").alias("a_done"),
        )
        finished = state.where(F.col("done"))
        moved = (
            state.where(~F.col("done"))
            .join(ahead, F.col("anc") == F.col("a_id"), "inner")
            .select(
                "id",
                F.col("a_anc").alias("anc"),
                (F.col("depth") + F.col("a_depth")).alias("depth"),
                F.col("a_done").alias("done"),
            )
        )
        state = finished.unionByName(moved).checkpoint()
        still_open = state.where(~F.col("done")).count()
        if still_open == open_count:
            break
        open_count = still_open
    return state.select(
        "id",
        F.when(F.col("done"), F.col("anc")).alias("root_id"),
        F.when(F.col("done"), F.col("depth")).alias("depth"),
        (~F.col("done")).alias("in_cycle"),
    )


def _links(projects: DataFrame, follows) -> DataFrame:
    """One row per project with the parent to follow, or NULL where its chain stops."""
    known = projects.select(F.col("project_id").alias("known_id"))
    joined = projects.join(known, F.col("parent_id") == F.col("known_id"), "left")
    go_on = F.col("known_id").isNotNull() & (F.col("parent_id") != F.col("project_id")) & follows
    return joined.select(
        F.col("project_id").alias("id"),
        F.when(go_on, F.col("parent_id")).alias("next_id"),
    )


def hierarchy_roots(projects: DataFrame) -> DataFrame:
    """Per project: its top ancestor, the number of links to it, and whether the chain loops.

    A chain stops at a project whose parent is NULL, itself, or not in the table.
    """
    chains = resolve_chains(_links(projects, F.lit(True)))
    return chains.select(
        F.col("id").alias("project_id"),
        "root_id",
        "depth",
        "in_cycle",
    )


def reporting_projects(projects: DataFrame, child_types=ROLLUP_CHILD_TYPES) -> DataFrame:
    """Per project, the first ancestor (or itself) that is not a roll-up child.

    Roll-up children are followed upwards through any number of levels; projects
    whose chain loops get no reporting project and are left out.
    """
    follows = F.col("project_type").isin(*child_types)
    chains = resolve_chains(_links(projects, follows))
    return chains.where(~F.col("in_cycle")).select(
        F.col("id").alias("project_id"), F.col("root_id").alias("reporting_id")
    )


def multilevel_rollup(projects: DataFrame, entries: DataFrame, child_types=ROLLUP_CHILD_TYPES) -> DataFrame:
    """Hours of nested roll-up children summed on their reporting project."""
    reporting = reporting_projects(projects, child_types)
    per_project = reporting.join(entry_rollup_measures(entries), "project_id", "left")
    member = F.col("project_id") != F.col("reporting_id")
    return per_project.groupBy("reporting_id").agg(
        F.count(F.lit(1)).alias("members"),
        _sum_where(member, "actual_hours").alias("rolled_actual_hours"),
        _sum_where(F.lit(True), "forecast_hours").alias("rolled_forecast_hours"),
    ).select("reporting_id", "members", "rolled_actual_hours", "rolled_forecast_hours")


