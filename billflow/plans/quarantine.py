"""Publishing the billing models in spite of bad records.

The gated publish blocks as a whole when a check fails. Here the raw rows that would make it fail are set aside first, each
with the name of the check as its reason, and both models are built from the rest. What was set aside is published
together with the models, so the tables always belong to the same run, and a rerun replaces them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.operators import checks, models
from billflow.plans import publish
from billflow.session import lasting_dir, new_run_dir
from billflow.sources.tables import read_table

NO_ORGANIZATION = "not_null_invoices_organization_id"
UNKNOWN_STATUS = "accepted_values_invoices_status"
CONFLICTING = "unique_organizations_organization_id"
ACCEPTED = "accepted"
#: What can become of a row of each raw table.
OUTCOMES = (
    ("invoices", ACCEPTED), ("invoices", NO_ORGANIZATION), ("invoices", UNKNOWN_STATUS), ("organizations", ACCEPTED), ("organizations", CONFLICTING),
)


def invoice_reason() -> Column:
    """The check that an invoice would fail, or null. It depends on the keys of the fact alone."""
    return F.when(F.col("organization_id").isNull(), F.lit(NO_ORGANIZATION)).when(
        ~F.col("status").isin(*checks.ACCEPTED_STATUSES), F.lit(UNKNOWN_STATUS)
    )


def conflicting_organizations(organizations: DataFrame) -> DataFrame:
    """Ids whose rows differ in an attribute that the dimension groups by, and so would stand there several times."""
    groups = organizations.select(*models.DIMENSION_KEYS).distinct()
    return checks.unique(groups, "organization_id").select("organization_id")


def quarantined_publish(spark: SparkSession, tables_dir: str, as_of="2025-01-01", root: str | None = None, database: str | None = None) -> DataFrame:
    """Publish fact and dimension from the usable rows; count the rows of each raw table by what became of them.

    Rows set aside are in the published tables ``set_aside_invoices`` and ``set_aside_organizations``. The checks of the
    gated publish run on the written models. Should one still fail, as for an organization without an id, nothing is
    published and ``published_rows`` is null. Invoices of an organization that was set aside stay in the fact.
    """
    root = root or lasting_dir(spark, "published")
    invoices, organizations = (read_table(spark, tables_dir, name) for name in ("invoices", "organizations"))
    folder = new_run_dir(spark, "quarantine")
    # One scan makes all that the models need and the counts; the second reads only what is set aside.
    models.billing_rollup(invoices).withColumn("reason", invoice_reason()).write.parquet(f"{folder}/rollup")
    rollup = spark.read.parquet(f"{folder}/rollup")
    conflicting_organizations(organizations).write.parquet(f"{folder}/conflicting")
    conflicting = spark.read.parquet(f"{folder}/conflicting")
    usable = rollup.where("reason is null")
    usable_organizations = organizations.join(conflicting, "organization_id", "left_anti")
    version = publish.new_version()
    results = publish.gated_publish(
        spark,
        {
            "invoices": models.fact_from_rollup(usable),
            "organizations": models.organization_dimension(usable_organizations, models.counts_from_rollup(usable), as_of),
            "set_aside_invoices": invoices.withColumn("reason", invoice_reason()).where("reason is not null"),
            "set_aside_organizations": organizations.join(conflicting, "organization_id", "left_semi").withColumn("reason", F.lit(CONFLICTING)),
        },
        checks.publish_billing_checks(), root, database, version,
    )
    published = results.first()["published"]

    def written(name: str) -> DataFrame:
        return spark.read.parquet(publish.version_path(root, name, version))

    counts = {("organizations", ACCEPTED): usable_organizations.count(), ("organizations", CONFLICTING): written("set_aside_organizations").count()}
    for reason, rows in rollup.groupBy("reason").agg(F.sum("source_rows")).collect():
        counts["invoices", reason or ACCEPTED] = rows
    rows = [
        (model, reason, counts.get((model, reason), 0), written(model).count() if published and reason == ACCEPTED else None)
        for model, reason in OUTCOMES
    ]
    return spark.createDataFrame(rows, "model string, reason string, source_rows bigint, published_rows bigint")
