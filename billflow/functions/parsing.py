"""Strict conversion of staged text fields to typed values.

A field converts only when its whole text has the expected shape; anything else,
surrounding spaces included, becomes NULL. Conversions stay JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text shapes; \A and \z anchor at the very start and end, so a trailing
# newline does not slip through as it would with $.
INTEGER_TEXT = r"\A-?[0-9]+\z"
DECIMAL_TEXT = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"
ISO_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_bigint_text(text: Column) -> Column:
    """ASCII digits with an optional leading '-', fitting 64 bits, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_decimal_text(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Optional '-', digits, and optionally '.' with one or two digits, else NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(f"decimal({precision},{scale})"))


def parse_date_text(text: Column) -> Column:
    """Exactly ``YYYY-MM-DD`` naming a real calendar date, else NULL."""
    return F.when(text.rlike(ISO_DATE_TEXT), text.try_cast("date"))


def is_iso_date_text(text: Column) -> Column:
    """True when the text is a real date written as ``YYYY-MM-DD``; NULL stays NULL."""
    return F.when(text.isNotNull(), F.coalesce(parse_date_text(text).isNotNull(), F.lit(False)))
