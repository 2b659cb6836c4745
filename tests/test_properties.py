"""Properties over generated rows: totals are preserved and the dimension equals join-then-aggregate."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from billflow.operators import models
from tests.test_models import INVOICE_SCHEMA, ORG_SCHEMA

statuses = st.sampled_from(["paid", "open", "PAID", " open", "pending", None])
amounts = st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=2, allow_nan=False))
invoice_rows = st.lists(
    st.tuples(st.integers(1, 30), st.one_of(st.none(), st.integers(1, 5)), st.one_of(st.none(), st.integers(1, 4)),
              statuses, amounts, amounts),
    max_size=25,
)
org_rows = st.lists(
    st.tuples(st.integers(1, 5), st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2024, 12, 31))),
              st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2024, 12, 31))),
              st.sampled_from(["US", "DE", None]), st.integers(-1, 2), st.just(dt.date(2019, 1, 1))),
    min_size=1,
    max_size=8,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=invoice_rows)
def test_fact_preserves_the_grand_total(spark, rows):
    invoices = spark.createDataFrame(rows, INVOICE_SCHEMA)
    fact = models.invoice_fact(invoices).collect()
    raw_total = sum((r[4] for r in rows if r[4] is not None), Decimal(0))
    fact_total = sum((r["amount"] for r in fact if r["amount"] is not None), Decimal(0))
    assert fact_total == raw_total
    assert len(fact) == len({(r[2], r[3]) for r in rows})


@SETTINGS
@given(orgs=org_rows, rows=invoice_rows)
def test_dimension_equals_join_then_aggregate(spark, orgs, rows):
    organizations = spark.createDataFrame(orgs, ORG_SCHEMA)
    invoices = spark.createDataFrame(rows, INVOICE_SCHEMA)
    got = {
        (r["organization_id"], r["legal_entity_country_code"], r["count_total_contracts_active"], r["created_date"]):
        (r["num_invoices"], r["num_transactions"], r["first_payment_date"], r["last_payment_date"])
        for r in models.organization_dimension(organizations, models.invoice_counts(invoices), "2025-01-01").collect()
    }
    groups = defaultdict(lambda: [0, 0, [], []])
    for o in orgs:
        key = (o[0], o[3], o[4], o[5])
        g = groups[key]
        g[2].append(o[1])
        g[3].append(o[2])
        for i in rows:
            if i[2] == o[0]:
                g[0] += 1
                g[1] += i[1] is not None
    expected = {
        k: (v[0], v[1], min((d for d in v[2] if d), default=None), max((d for d in v[3] if d), default=None))
        for k, v in groups.items()
    }
    assert got == expected
