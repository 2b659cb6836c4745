"""Scalar helpers: strict parsing, fiscal quarters, Sunday weeks, safe and exact ratios, date ranges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from billflow.functions import (
    fiscal_quarter_start,
    in_date_range,
    is_iso_date_text,
    parse_bigint_text,
    parse_date_text,
    parse_decimal_text,
    week_start_sunday,
)
from billflow.functions.dates import fiscal_quarter_start_of, shift_quarters


def test_strict_text_parsing(spark):
    texts = ["12", "-12", "0012", " 12", "12 ", "1,000", "12.5", "12.50", "12.345", "INV-1", "", None,
             "99999999999999999999", "2024-02-29", "2024-02-30", "2024-2-3", "03/02/2024", "2024-01-01\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = {
        r["t"]: r
        for r in df.select(
            "t",
            parse_bigint_text(F.col("t")).alias("b"),
            parse_decimal_text(F.col("t")).alias("d"),
            parse_date_text(F.col("t")).alias("day"),
            is_iso_date_text(F.col("t")).alias("ok"),
        ).collect()
    }
    assert rows["12"]["b"] == 12 and rows["-12"]["b"] == -12 and rows["0012"]["b"] == 12
    assert rows[" 12"]["b"] is None and rows["12 "]["b"] is None and rows["INV-1"]["b"] is None
    assert rows["99999999999999999999"]["b"] is None
    assert rows["12.5"]["d"] == Decimal("12.50") and rows["12.50"]["d"] == Decimal("12.50")
    assert rows["12.345"]["d"] is None and rows["1,000"]["d"] is None
    assert rows["2024-02-29"]["day"] == dt.date(2024, 2, 29) and rows["2024-02-29"]["ok"] is True
    for bad in ("2024-02-30", "2024-2-3", "03/02/2024", "", "2024-01-01\n"):
        assert rows[bad]["day"] is None and rows[bad]["ok"] is False
    assert rows[None]["ok"] is None


def test_fiscal_quarters_start_in_february_may_august_november(spark):
    days = [dt.date(2023, 1, 31), dt.date(2023, 2, 1), dt.date(2023, 4, 30), dt.date(2023, 3, 31), dt.date(2024, 11, 15)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(fiscal_quarter_start(F.col("d"))).collect()]
    assert got == [dt.date(2022, 11, 1), dt.date(2023, 2, 1), dt.date(2023, 2, 1), dt.date(2023, 2, 1), dt.date(2024, 11, 1)]
    assert [fiscal_quarter_start_of(d) for d in days] == got
    assert shift_quarters(dt.date(2024, 11, 1), -1) == dt.date(2024, 8, 1)
    assert shift_quarters(dt.date(2024, 11, 1), 7) == dt.date(2026, 8, 1)


def test_week_starts_on_the_sunday_on_or_before():
    assert week_start_sunday("2023-09-03") == dt.date(2023, 9, 3)
    assert week_start_sunday("2023-09-06") == dt.date(2023, 9, 3)
    assert week_start_sunday("2024-11-15") == dt.date(2024, 11, 10)


def test_date_range_on_timestamps_uses_midnight_utc(spark):
    utc = dt.timezone.utc
    stamps = [dt.datetime(2024, 1, 1, tzinfo=utc), dt.datetime(2024, 1, 31, tzinfo=utc),
              dt.datetime(2024, 1, 31, 0, 0, 0, 1, tzinfo=utc), dt.datetime(2023, 12, 31, 23, 59, tzinfo=utc), None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(stamps)], "i int, ts timestamp")
    kept = sorted(r["i"] for r in df.where(in_date_range(df, "ts", "2024-01-01", "2024-01-31")).collect())
    assert kept == [0, 1]
