"""Billing models: the invoice fact and the organization dimension.

Both are plain aggregations over the raw tables. The dimension is computed with
the aggregation pushed below the join: invoices are first counted per
organization (a partial, map-side aggregation, so a very large organization does
not end up as one huge group), and only those per-organization counts are joined
to the grouped organization rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billflow.functions.dates import as_date

FACT_KEYS = ("organization_id", "status")
DIMENSION_KEYS = (
    "organization_id",
    "legal_entity_country_code",
    "count_total_contracts_active",
    "created_date",
)
DIMENSION_COLUMNS = (
    "organization_id",
    "first_payment_date",
    "last_payment_date",
    "legal_entity_country_code",
    "count_total_contracts_active",
    "created_date",
    "num_invoices",
    "num_transactions",
    "days_since_first_payment",
    "days_since_last_payment",
)
ORGANIZATION_COLUMNS = DIMENSION_COLUMNS[:6]


def invoice_fact(invoices: DataFrame) -> DataFrame:
    """Sum ``amount`` and ``payment_amount`` per organization and status.

    NULL is its own value in either key; every raw row counts, repeats included;
    a group whose values are all NULL sums to NULL.
    """
    return invoices.groupBy(*FACT_KEYS).agg(
        F.sum("amount").alias("amount"),
        F.sum("payment_amount").alias("payment_amount"),
    )


def organization_invoice_join(organizations: DataFrame, invoices: DataFrame) -> DataFrame:
    """Left join of organization rows to invoice rows on ``organization_id``.

    Written as an inner join plus the organizations that have no invoice. An inner
    join lets adaptive execution split a hot organization's invoices across tasks,
    which a left outer join cannot do on its null-supplying side. Repeated
    organization rows fan out; invoices with a NULL or unknown organization drop.
    """
    invoice_cols = [c for c in invoices.columns if c != "organization_id"]
    orgs = organizations.select(*ORGANIZATION_COLUMNS)
    matched = orgs.join(invoices.where(F.col("organization_id").isNotNull()), "organization_id", "inner")
    invoiced_ids = invoices.select("organization_id").where(F.col("organization_id").isNotNull()).distinct()
    unmatched = orgs.join(invoiced_ids, "organization_id", "left_anti").select(
        *orgs.columns,
        *[F.lit(None).cast(invoices.schema[c].dataType).alias(c) for c in invoice_cols],
    )
    return matched.select(*orgs.columns, *invoice_cols).unionByName(unmatched)


def invoice_counts(invoices: DataFrame) -> DataFrame:
    """Per organization: invoice rows with an invoice id, and with a transaction id.

    Not distinct: repeated rows count each time.
    """
    return (
        invoices.where(F.col("organization_id").isNotNull())
        .groupBy("organization_id")
        .agg(
            F.count("invoice_id").alias("invoice_rows"),
            F.count("transaction_id").alias("transaction_rows"),
        )
    )


def billing_rollup(invoices: DataFrame) -> DataFrame:
    """Per organization and status, all that the invoice fact and the organization dimension need of the invoices."""
    return invoices.groupBy(*FACT_KEYS).agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.sum("amount").alias("amount"),
        F.sum("payment_amount").alias("payment_amount"),
        F.count("invoice_id").alias("invoice_rows"),
        F.count("transaction_id").alias("transaction_rows"),
    )


def fact_from_rollup(rollup: DataFrame) -> DataFrame:
    """The invoice fact, as :func:`invoice_fact` computes it from the invoices."""
    return rollup.select(*FACT_KEYS, "amount", "payment_amount")


def counts_from_rollup(rollup: DataFrame) -> DataFrame:
    """Rows per organization, as :func:`invoice_counts` computes them from the invoices."""
    return (
        rollup.where(F.col("organization_id").isNotNull())
        .groupBy("organization_id")
        .agg(F.sum("invoice_rows").alias("invoice_rows"), F.sum("transaction_rows").alias("transaction_rows"))
    )


def organization_dimension(
    organizations: DataFrame,
    counts: DataFrame,
    as_of: dt.date | str = "2025-01-01",
    fan_out: bool = True,
    elapsed: bool = False,
) -> DataFrame:
    """One row per organization attribute group with payment span, counts and recency.

    ``counts`` holds the invoice and transaction rows of each organization (:func:`invoice_counts`).

    Groups raw organization rows by id, country, active contracts and created date
    (NULL is a value). ``num_invoices`` and ``num_transactions`` count the
    organization's invoices; with ``fan_out`` (the default) they are multiplied by
    the group's row count, as a join of repeated organization rows to invoices
    would. By default recency is the earliest first or earliest last payment date
    minus ``as_of`` (negative for the past); ``elapsed=True`` gives ``as_of`` minus
    the earliest first and the latest last payment instead.
    """
    day = F.lit(as_date(as_of))
    groups = organizations.groupBy(*DIMENSION_KEYS).agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.min("first_payment_date").alias("first_payment_date"),
        F.max("last_payment_date").alias("last_payment_date"),
        F.min("last_payment_date").alias("earliest_last_payment_date"),
    )
    joined = groups.join(counts, "organization_id", "left")
    factor = F.col("source_rows") if fan_out else F.lit(1).cast("bigint")
    if elapsed:
        days_first = F.datediff(day, F.col("first_payment_date"))
        days_last = F.datediff(day, F.col("last_payment_date"))
    else:
        days_first = F.datediff(F.col("first_payment_date"), day)
        days_last = F.datediff(F.col("earliest_last_payment_date"), day)
    return joined.select(
        "organization_id",
        "first_payment_date",
        "last_payment_date",
        "legal_entity_country_code",
        "count_total_contracts_active",
        "created_date",
        (factor * F.coalesce("invoice_rows", F.lit(0))).cast("bigint").alias("num_invoices"),
        (factor * F.coalesce("transaction_rows", F.lit(0))).cast("bigint").alias("num_transactions"),
        days_first.cast("bigint").alias("days_since_first_payment"),
        days_last.cast("bigint").alias("days_since_last_payment"),
    )


def payment_recency(organizations: DataFrame, as_of: dt.date | str = "2025-01-01") -> DataFrame:
    """Per organization id: earliest first and earliest last payment date minus ``as_of``."""
    day = F.lit(as_date(as_of))
    return organizations.groupBy("organization_id").agg(
        F.datediff(F.min("first_payment_date"), day).cast("bigint").alias("days_since_first_payment"),
        F.datediff(F.min("last_payment_date"), day).cast("bigint").alias("days_since_last_payment"),
    )


def latest_invoice_versions(invoices: DataFrame) -> DataFrame:
    """The latest loaded version of each invoice, one row per ``invoice_id``.

    Reloaded or updated invoices appear again with a later ``loaded_at``; rows equal
    in invoice id and load time are copies, so any one of them will do. Ranking
    with ``row_number() = 1`` lets Spark cut each task's rows to one per invoice
    before the shuffle (a partial window group limit). Each invoice has only a few
    versions, so the shuffle by invoice id spreads evenly however large one
    organization is.
    """
    latest_first = Window.partitionBy("invoice_id").orderBy(F.col("loaded_at").desc())
    return (
        invoices.withColumn("_version_rank", F.row_number().over(latest_first))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def late_invoice_loads(invoices: DataFrame, min_days: int = 20) -> DataFrame:
    """Invoices that reached the warehouse ``min_days`` or more after their issue date.

    One row per organization and issue month with late rows: how many, the longest
    delay in days and their summed amount. The load day is the UTC calendar day of
    ``loaded_at``, whatever the session time zone.
    """
    load_day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    delay = F.datediff(load_day, F.col("invoice_date"))
    return (
        invoices.withColumn("_delay", delay)
        .where(F.col("_delay") >= min_days)
        .groupBy("organization_id", F.trunc("invoice_date", "month").alias("issue_month"))
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.max("_delay").cast("bigint").alias("max_delay_days"),
            F.sum("amount").alias("late_amount"),
        )
    )


def receivables_aging(invoices: DataFrame, as_of, open_statuses: Sequence[str] = ("open", "pending")) -> DataFrame:
    """What each organization owes per currency, by days since the invoices were issued.

    ``invoices`` holds each invoice once. Amounts are net of payments; credit notes keep their sign.
    """
    due = F.col("amount") - F.coalesce("payment_amount", F.lit(0))
    age = F.datediff(F.lit(as_of).cast("date"), "invoice_date")
    spans = {"due_0_30": age <= 30, "due_31_60": age.between(31, 60), "due_61_90": age.between(61, 90), "due_over_90": age > 90}

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, due)), F.lit(0)).cast("decimal(38,2)")

    return (
        invoices.where(F.col("status").isin(*open_statuses))
        .groupBy("organization_id", "currency")
        .agg(F.count("*").alias("invoices"), *(total(c).alias(n) for n, c in spans.items()), total(F.lit(True)).alias("due_total"))
    )
