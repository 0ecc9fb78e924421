"""Column expressions: cleansing of raw text and exact rounding of ratios."""

from tablefare.functions.cleansing import (
    clean_string,
    parse_calendar_date,
    parse_utc_timestamp,
    reject_reason,
    strict_decimal,
    strict_int,
    to_boolean,
    utc_date,
)
from tablefare.functions.rounding import round_half_even_ratio, round_half_up_ratio

__all__ = [
    "clean_string",
    "parse_calendar_date",
    "parse_utc_timestamp",
    "reject_reason",
    "round_half_even_ratio",
    "round_half_up_ratio",
    "strict_decimal",
    "strict_int",
    "to_boolean",
    "utc_date",
]
