"""What customers owe: payments matched to invoices, past month ends, and invoices still to arrive."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billflow.functions.dates import as_date

OPEN_STATUSES = ("open", "pending")
AMOUNT = "decimal(38,2)"
#: Days after issue from which on an unpaid amount moves to the next column.
AGE_STEPS = {"due_0_30": None, "due_31_60": 31, "due_61_90": 61, "due_over_90": 91}


def _utc_day(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def match_payments(invoices: DataFrame, open_statuses: Sequence[str] = OPEN_STATUSES) -> DataFrame:
    """Unpaid invoices with what payments settle of them, the oldest first, per organization and currency.

    ``invoices`` has each invoice once. All payments and credit notes of a group are used up in order of invoice date
    and id, whichever invoice they were booked on. An organization may have a large share of all invoices, so its
    order is summed up in two steps: over days, then within each day.
    """
    group, owed = ["organization_id", "currency"], F.greatest("amount", F.lit(0))
    unpaid = invoices.where(F.col("status").isin(*open_statuses) & F.col("amount").isNotNull())
    days = unpaid.groupBy(*group, "invoice_date").agg(
        F.sum(owed).alias("owed"), F.sum(F.coalesce("payment_amount", F.lit(0)) - F.least("amount", F.lit(0))).alias("credit")
    )
    own = Window.partitionBy(*group)
    before = own.orderBy("invoice_date").rowsBetween(Window.unboundedPreceding, -1)
    funds = F.sum("credit").over(own) - F.coalesce(F.sum("owed").over(before), F.lit(0))
    funded = days.select(*[F.col(c).alias(f"{c}_") for c in (*group, "invoice_date")], funds.cast(AMOUNT).alias("funds"))
    in_day = Window.partitionBy(*group, "invoice_date").orderBy("invoice_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = unpaid.where("amount > 0").withColumn("earlier", F.coalesce(F.sum("amount").over(in_day), F.lit(0)))
    matches = [rows[c].eqNullSafe(funded[f"{c}_"]) for c in (*group, "invoice_date")]
    left = F.col("funds") - F.col("earlier")
    settled = F.greatest(F.least(left, F.col("amount")), F.lit(0)).cast(AMOUNT)
    return rows.join(funded, matches).select(
        "invoice_id", *group, "invoice_date", "amount", settled.alias("settled"), (F.col("amount") - settled).cast(AMOUNT).alias("remaining")
    )


def month_end_receivables(
    invoices: DataFrame, first: dt.date | str, last: dt.date | str, open_statuses: Sequence[str] = OPEN_STATUSES
) -> DataFrame:
    """What was owed per currency at the end of each month from ``first`` to ``last``, by age, as invoices stood then.

    ``invoices`` has a row for each load of an invoice. A load holds until the next one. It adds its amount
    in the month in which it comes to hold or reaches another age, and takes it off where that ends, so it makes a few rows
    however long it holds. Running sums of these give every month end.
    """
    first_month, last_month = (d.year * 12 + d.month for d in (as_date(first), as_date(last)))
    loads = Window.partitionBy("invoice_id").orderBy("loaded_at")
    start = F.greatest(_month_number(_utc_day("loaded_at")), F.lit(first_month))
    end = F.coalesce(_month_number(_utc_day("next_load")), F.lit(last_month + 1))
    held = (
        invoices.withColumn("next_load", F.lead("loaded_at").over(loads))
        .where(F.col("status").isin(*open_statuses))
        .select(
            "organization_id", "currency", (F.col("amount") - F.coalesce("payment_amount", F.lit(0))).alias("due"),
            start.alias("start"), F.least(end, F.lit(last_month + 1)).alias("end"), "invoice_date",
        )
        .where("start < end")
    )
    aged = [F.col("start") if days is None else _month_number(F.date_add("invoice_date", days)) for days in AGE_STEPS.values()]
    limits = [F.greatest(F.least(month, F.col("end")), F.col("start")) for month in aged] + [F.col("end")]

    def change(month: Column, measure: str, value: Column) -> Column:
        organization = F.col("organization_id") if measure == "invoices" else F.lit(None).cast("long")
        return F.struct(organization.alias("organization_id"), F.lit(measure).alias("measure"), month.alias("month"), value.cast("decimal(18,2)").alias("value"))

    due = F.coalesce("due", F.lit(0)).cast("decimal(18,2)")
    changes = [change(F.col("start"), "invoices", F.lit(1)), change(F.col("end"), "invoices", F.lit(-1))]
    for column, begin, stop in zip(AGE_STEPS, limits, limits[1:]):
        changes += [F.when(begin < stop, change(begin, column, due)), F.when(begin < stop, change(stop, column, -due))]
    # Only the number of invoices is kept per organization; amounts are added up over all of them at once.
    by_organization = (
        held.select("currency", F.inline(F.array_compact(F.array(*changes))))
        .groupBy("organization_id", "currency", "measure", "month").agg(F.sum("value").alias("value"))
    )
    to_date = Window.partitionBy("organization_id", "currency", "measure").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = F.sum("value").over(to_date)
    owing = (running > 0).cast("int") - (running - F.col("value") > 0).cast("int")  # 1 when it begins to owe, -1 when it ends
    of = lambda measure, value: F.sum(F.when(F.col("measure") == measure, F.col(value)))
    by_currency = by_organization.withColumn("owing", owing).groupBy("currency", "month").agg(
        of("invoices", "owing").alias("organizations"), of("invoices", "value").cast("long").alias("invoices"), *[of(c, "value").alias(c) for c in AGE_STEPS]
    )
    ends = F.sequence(F.lit(first_month), F.lit(last_month))
    grid = by_currency.select("currency").distinct().select("currency", F.explode(ends).alias("month"))
    to_date = Window.partitionBy("currency").orderBy("month").rangeBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.coalesce(F.sum(c).over(to_date), F.lit(0))
    amounts = {c: total(c).cast(AMOUNT) for c in AGE_STEPS}
    return (
        by_currency.withColumn("shown", F.lit(False)).unionByName(grid.withColumn("shown", F.lit(True)), allowMissingColumns=True)
        .select(
            F.last_day(F.make_date(F.floor((F.col("month") - 1) / 12).cast("int"), (F.col("month") - 1) % 12 + 1, F.lit(1))).alias("month_end"),
            "currency", total("organizations").cast("long").alias("organizations"), total("invoices").cast("long").alias("invoices"),
            *[c.alias(n) for n, c in amounts.items()], sum(amounts.values(), F.lit(0)).cast(AMOUNT).alias("due_total"), "shown",
        )
        .where("shown and invoices > 0").drop("shown")
    )


def expected_invoices(invoices: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per issue month, invoices arrived by ``as_of`` and how many to expect once late ones are in.

    Months that are complete to a certain delay tell by what factor the invoices arrived so far grow in the
    month of delay after it; a young month is carried on by all factors that it has not lived through yet.
    ``invoices`` may have several loads of an invoice; the first is its arrival.
    """
    day = as_date(as_of)
    newest = F.lit((day - dt.timedelta(days=1)).year * 12 + (day - dt.timedelta(days=1)).month)
    arrivals = invoices.groupBy("invoice_id").agg(F.min_by("invoice_date", "loaded_at").alias("issued"), F.min("loaded_at").alias("loaded_at"))
    issue_month = F.trunc("issued", "month").cast("date")
    counts = (
        arrivals.where((_utc_day("loaded_at") < F.lit(day)) & (F.col("issued") < F.lit(day)))
        .select(issue_month.alias("issue_month"), F.greatest(_month_number(_utc_day("loaded_at")) - _month_number(F.col("issued")), F.lit(0)).alias("delay"))
        .groupBy("issue_month", "delay").agg(F.count("*").alias("n"))
    )
    months = counts.groupBy("issue_month").agg(F.sum("n").alias("arrived")).withColumn("age", newest - _month_number(F.col("issue_month")))
    grid = months.select("issue_month", "age", F.explode(F.sequence(F.lit(0), "age")).alias("delay"))
    to_delay = Window.partitionBy("issue_month").orderBy("delay")
    triangle = grid.join(counts, ["issue_month", "delay"], "left").withColumn("n", F.coalesce(F.sum("n").over(to_delay), F.lit(0)))
    sums = triangle.groupBy("delay").agg(F.sum("n").alias("later"), F.coalesce(F.sum(F.when(F.col("age") > F.col("delay"), F.col("n"))), F.lit(0)).alias("now"))
    following = sums.select((F.col("delay") - 1).alias("delay"), "later")
    factor = F.when(F.col("now") == 0, 1.0).otherwise(F.col("later") / F.when(F.col("now") != 0, F.col("now")))
    rest = Window.orderBy(F.desc("delay"))  # a row for each month of delay
    factors = sums.select("delay", "now").join(following, "delay").withColumn("factors", F.collect_list(factor).over(rest))
    growth = factors.select(F.col("delay").alias("age"), F.aggregate("factors", F.lit(1.0), lambda x, y: x * y).alias("growth"))
    expected = F.col("arrived") * F.coalesce("growth", F.lit(1.0))
    return months.join(growth, "age", "left").select(
        "issue_month", "arrived", expected.alias("expected"), (F.col("arrived") / expected).alias("share_arrived")
    )
