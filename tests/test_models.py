"""Invoice fact and organization dimension on small hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from billflow.operators import checks, models

INVOICE_SCHEMA = (
    "invoice_id bigint, transaction_id bigint, organization_id bigint, status string, "
    "amount decimal(18,2), payment_amount decimal(18,2)"
)
ORG_SCHEMA = (
    "organization_id bigint, first_payment_date date, last_payment_date date, legal_entity_country_code string, "
    "count_total_contracts_active bigint, created_date date"
)


def d(s):
    return dt.date.fromisoformat(s)


@pytest.fixture
def invoices(spark):
    rows = [
        (1, 10, 1, "paid", Decimal("40"), Decimal("40")),
        (2, 10, 1, "paid", Decimal("20"), None),
        (3, None, 1, "open", Decimal("100"), None),
        (4, 11, 2, "pending", Decimal("70"), None),
        (5, 12, 9, "PAID", Decimal("5"), Decimal("5")),
        (6, 13, None, "refunded", Decimal("-8"), None),
    ]
    return spark.createDataFrame(rows, INVOICE_SCHEMA)


@pytest.fixture
def organizations(spark):
    rows = [
        (1, d("2024-01-01"), d("2024-01-21"), "US", 2, d("2023-12-01")),
        (2, d("2024-01-06"), d("2024-01-11"), "DE", 1, d("2023-12-02")),
        (2, d("2024-01-08"), d("2024-01-26"), "DE", 1, d("2023-12-02")),
        (3, None, None, "FR", 0, d("2023-12-03")),
    ]
    return spark.createDataFrame(rows, ORG_SCHEMA)


def test_invoice_fact(invoices):
    got = {(r[0], r[1]): (r[2], r[3]) for r in models.invoice_fact(invoices).collect()}
    assert got == {
        (1, "paid"): (Decimal("60.00"), Decimal("40.00")),
        (1, "open"): (Decimal("100.00"), None),
        (2, "pending"): (Decimal("70.00"), None),
        (9, "PAID"): (Decimal("5.00"), Decimal("5.00")),
        (None, "refunded"): (Decimal("-8.00"), None),
    }
    assert str(models.invoice_fact(invoices).schema["amount"].dataType) == "DecimalType(28,2)"


def test_fact_checks_each_report_one_failure(invoices):
    fact = models.invoice_fact(invoices)
    assert checks.not_null(fact, "organization_id").count() == 1
    assert [tuple(r) for r in checks.unique(fact, "organization_id").collect()] == [(1, 2)]
    assert [tuple(r) for r in checks.accepted_values(fact, "status").collect()] == [("PAID", 1)]


def test_dimension_as_of_end_of_january(organizations, invoices):
    dim = models.organization_dimension(organizations, models.invoice_counts(invoices), "2024-01-31")
    got = {
        r["organization_id"]: (r["first_payment_date"], r["last_payment_date"], r["num_invoices"],
                               r["num_transactions"], r["days_since_first_payment"], r["days_since_last_payment"])
        for r in dim.collect()
    }
    assert got == {
        1: (d("2024-01-01"), d("2024-01-21"), 3, 2, -30, -10),
        2: (d("2024-01-06"), d("2024-01-26"), 2, 2, -25, -20),
        3: (None, None, 0, 0, None, None),
    }
    assert list(dim.columns) == list(models.DIMENSION_COLUMNS)
    assert checks.not_null(dim, "organization_id").count() == 0
    assert checks.unique(dim, "organization_id").count() == 0


def test_dimension_options(organizations, invoices):
    distinct = {r["organization_id"]: r["num_invoices"] for r in
                models.organization_dimension(organizations, models.invoice_counts(invoices), "2024-01-31", fan_out=False).collect()}
    assert distinct == {1: 3, 2: 1, 3: 0}
    elapsed = {r["organization_id"]: (r["days_since_first_payment"], r["days_since_last_payment"]) for r in
               models.organization_dimension(organizations, models.invoice_counts(invoices), "2024-01-31", elapsed=True).collect()}
    assert elapsed[2] == (25, 5)


def test_join_keeps_organizations_without_invoices_and_fans_out(organizations, invoices):
    joined = models.organization_invoice_join(organizations, invoices)
    rows = joined.collect()
    by_org = {}
    for r in rows:
        by_org.setdefault(r["organization_id"], []).append(r["invoice_id"])
    assert sorted(by_org[1]) == [1, 2, 3]
    assert sorted(by_org[2]) == [4, 4]
    assert by_org[3] == [None]
    assert 9 not in by_org and None not in by_org
    brute = [
        (o["organization_id"], i["invoice_id"])
        for o in organizations.collect()
        for i in invoices.collect()
        if o["organization_id"] is not None and o["organization_id"] == i["organization_id"]
    ]
    assert len(rows) == len(brute) + 1


def test_payment_recency_uses_earliest_dates(organizations):
    got = {r[0]: (r[1], r[2]) for r in models.payment_recency(organizations, "2024-01-31").collect()}
    assert got[2] == (-25, -20)
    assert got[3] == (None, None)


def test_late_loads_use_the_utc_load_day(spark):
    utc = dt.timezone.utc
    rows = [
        (1, 7, d("2024-01-01"), dt.datetime(2024, 1, 20, 23, 30, tzinfo=utc), Decimal("5")),
        (2, 7, d("2024-01-05"), dt.datetime(2024, 1, 25, 0, 10, tzinfo=utc), Decimal("6")),
        (3, 7, d("2024-01-09"), dt.datetime(2024, 3, 1, 12, 0, tzinfo=utc), None),
        (4, None, d("2024-02-01"), dt.datetime(2024, 4, 1, tzinfo=utc), Decimal("1")),
    ]
    invoices = spark.createDataFrame(rows, "invoice_id bigint, organization_id bigint, invoice_date date, "
                                           "loaded_at timestamp, amount decimal(18,2)")
    got = {(r[0], r[1]): tuple(r[2:]) for r in models.late_invoice_loads(invoices, 20).collect()}
    assert got == {(7, d("2024-01-01")): (2, 52, Decimal("6.00")), (None, d("2024-02-01")): (1, 60, Decimal("1.00"))}


def test_receivables_aging_by_hand(spark):
    rows = [(1, "open", 100, 40, 0), (1, "pending", 10, None, 31), (1, "open", -5, None, 90), (1, "paid", 7, None, 5), (1, "open", None, 3, 400)]
    invoices = spark.createDataFrame(rows, "organization_id long, status string, amount int, payment_amount int, age int").selectExpr(
        "organization_id", "'USD' currency", "status", "cast(amount as decimal(18,2)) amount",
        "cast(payment_amount as decimal(18,2)) payment_amount", "date_sub(date'2025-01-01', age) invoice_date",
    )
    row = models.receivables_aging(invoices, "2025-01-01").first()
    assert [int(x) for x in row[2:]] == [4, 60, 10, -5, 0, 65]
