"""Data-quality checks.

A check returns the rows that violate it and passes when there are none; its
failure count is the number of rows returned. :func:`run_checks` evaluates a list
of checks over named models and returns one summary row per check, all in one
Spark job (each check reduces to a count, and the counts are unioned).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billflow.functions.parsing import is_iso_date_text

ERROR = "error"
WARN = "warn"

# The nine invoice statuses the billing system may report, compared exactly.
ACCEPTED_STATUSES = (
    "paid",
    "processing",
    "refunded",
    "failed",
    "cancelled",
    "credited",
    "open",
    "pending",
    "skipped",
)


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Whole rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """One row per non-NULL key occurring on more than one row, with ``n_records``."""
    keys = [columns] if isinstance(columns, str) else list(columns)
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (
        df.where(present)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def accepted_values(df: DataFrame, column: str, values: Sequence[str] = ACCEPTED_STATUSES) -> DataFrame:
    """Each distinct non-NULL value outside ``values`` (exact match), with ``n_records``."""
    col = F.col(column)
    return (
        df.where(col.isNotNull() & ~col.isin(*values))
        .groupBy(col.alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def pattern_mismatch(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Each distinct non-NULL value whose whole text does not match ``pattern``, with ``n_records``."""
    col = F.col(column)
    return (
        df.where(col.isNotNull() & ~col.rlike(pattern))
        .groupBy(col.alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def not_greater_than_one(df: DataFrame, column: str) -> DataFrame:
    """Whole rows whose value exceeds 1; exactly 1 and NULL pass."""
    return df.where(F.col(column) > 1)


def not_less_than_zero(df: DataFrame, column: str, ref_column: str) -> DataFrame:
    """``(ref_column, column)`` for each row whose value is below 0."""
    return df.select(ref_column, column).where(F.col(column) < 0)


def date_format(df: DataFrame, column: str) -> DataFrame:
    """One row with ``cnt`` = non-NULL values that are not real ``YYYY-MM-DD`` dates.

    No row when there is no such value.
    """
    return df.agg(F.count_if(~is_iso_date_text(F.col(column))).alias("cnt")).where(F.col("cnt") > 0)


def sum_matches(df: DataFrame, total: str, parts: Sequence[str]) -> DataFrame:
    """Whole rows whose ``total`` differs from the sum of ``parts``; rows with a NULL are skipped."""
    parts_sum: Column = reduce(lambda a, b: a + b, [F.col(p) for p in parts])
    return df.where(F.col(total) != parts_sum)


@dataclass(frozen=True)
class Check:
    """A named check bound to one model, with the severity of a failure."""

    name: str
    model: str
    severity: str
    violations: Callable[[DataFrame], DataFrame]


def check_status(failures: Column, severity: str) -> Column:
    """'pass' with no failures, else 'warn' or 'fail' by severity."""
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("warn" if severity == WARN else "fail"))


def run_checks(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: ``check_name, model, severity, failures, status``."""
    rows = []
    for check in checks:
        failures = check.violations(models[check.model]).agg(F.count(F.lit(1)).alias("failures"))
        rows.append(
            failures.select(
                F.lit(check.name).alias("check_name"),
                F.lit(check.model).alias("model"),
                F.lit(check.severity).alias("severity"),
                F.col("failures"),
                check_status(F.col("failures"), check.severity).alias("status"),
            )
        )
    return reduce(DataFrame.unionAll, rows)


def declared_billing_checks() -> list[Check]:
    """The five column checks declared on the invoice fact and organization dimension."""
    return [
        Check("not_null_invoices_organization_id", "invoices", ERROR, lambda d: not_null(d, "organization_id")),
        Check("unique_invoices_organization_id", "invoices", ERROR, lambda d: unique(d, "organization_id")),
        Check("accepted_values_invoices_status", "invoices", ERROR, lambda d: accepted_values(d, "status")),
        Check("not_null_organizations_organization_id", "organizations", ERROR, lambda d: not_null(d, "organization_id")),
        Check("unique_organizations_organization_id", "organizations", ERROR, lambda d: unique(d, "organization_id")),
    ]


def publish_billing_checks() -> list[Check]:
    """The checks that gate publishing: as declared, but the fact is unique per organization and status.

    The fact holds one row per organization and status, so uniqueness of the
    organization alone would block every organization with two statuses.
    """
    checks = declared_billing_checks()
    checks[1] = Check(
        "unique_invoices_organization_id_status",
        "invoices",
        ERROR,
        lambda d: unique(d, ["organization_id", "status"]),
    )
    return checks


def project_record_checks() -> list[Check]:
    """Checks on project records: id and code present and unique, type present."""
    present = [Check(f"not_null_{c}", "projects", ERROR, partial(not_null, column=c)) for c in ("project_id", "project_code", "project_type")]
    return present + [Check(f"unique_{c}", "projects", ERROR, partial(unique, columns=c)) for c in ("project_id", "project_code")]
