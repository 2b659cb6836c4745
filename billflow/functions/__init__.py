"""Column expressions shared by the operators: dates, safe ratios, strict text parsing."""

from billflow.functions.dates import (
    as_date,
    fiscal_quarter_start,
    in_date_range,
    shift_quarters,
    week_start_sunday,
)
from billflow.functions.parsing import (
    is_iso_date_text,
    parse_bigint_text,
    parse_date_text,
    parse_decimal_text,
)

__all__ = [
    "as_date",
    "fiscal_quarter_start",
    "in_date_range",
    "is_iso_date_text",
    "parse_bigint_text",
    "parse_date_text",
    "parse_decimal_text",
    "shift_quarters",
    "week_start_sunday",
]
