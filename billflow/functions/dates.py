"""Date helpers: inclusive ranges, fiscal quarters and Sunday-based weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def _bound(value: dt.date | str, dtype: T.DataType) -> Column:
    """A literal bound of the column's own type, so the comparison reaches the scan.

    On a timestamp column a date bound is midnight UTC of that day, whatever the
    session time zone.
    """
    day = as_date(value)
    if isinstance(dtype, T.TimestampType):
        return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")
    return F.lit(day)


def in_date_range(df: DataFrame, column: str, start, end) -> Column:
    """Predicate: ``column`` lies between ``start`` and ``end``, both inclusive; NULL is false."""
    dtype = df.schema[column].dataType
    return F.col(column).between(_bound(start, dtype), _bound(end, dtype))


def fiscal_quarter_start(date_col: Column, first_month: int = 2) -> Column:
    """First day of the fiscal quarter holding ``date_col``.

    Fiscal quarters start in ``first_month`` and every three months after it; with
    the default they start on 1 February, May, August and November.
    """
    shift = (first_month - 1) % 3
    if shift == 0:
        return F.trunc(date_col, "quarter")
    return F.add_months(F.trunc(F.add_months(date_col, -shift), "quarter"), shift)


def fiscal_quarter_start_of(day: dt.date | str, first_month: int = 2) -> dt.date:
    """Python counterpart of :func:`fiscal_quarter_start` for a single parameter date."""
    day = as_date(day)
    months = day.year * 12 + day.month - 1 - (first_month - 1)
    months -= months % 3
    months += first_month - 1
    return dt.date(months // 12, months % 12 + 1, 1)


def shift_quarters(day: dt.date, quarters: int) -> dt.date:
    """Move a quarter start by a whole number of quarters."""
    months = day.year * 12 + day.month - 1 + 3 * quarters
    return dt.date(months // 12, months % 12 + 1, 1)


def week_start_sunday(day: dt.date | str) -> dt.date:
    """The Sunday on or before ``day`` (weeks run Sunday to Saturday)."""
    day = as_date(day)
    return day - dt.timedelta(days=(day.weekday() + 1) % 7)
