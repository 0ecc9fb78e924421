"""Cleansing expressions for raw text columns.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Casts use ``try_cast`` / ``try_to_*``: with ANSI mode on, a
plain cast throws on bad input, while the rules below want NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, since $ also matches before a last line break.
# Optional minus, digits, optionally a point and more digits.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Optional minus and digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Words accepted as booleans, compared after trimming and upper-casing.
TRUE_WORDS = ("TRUE", "1", "YES", "Y")
FALSE_WORDS = ("FALSE", "0", "NO", "N")
# ISO-8601 date-time: date, space or T, time, optional fraction, optional Z or offset.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
# Calendar date layouts, tried in this order, each guarded by its exact shape.
DATE_FORMATS = (
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
    ("dd-MM-yyyy", r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"),
)
_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_string(c: str | Column) -> Column:
    """Trims leading and trailing spaces (U+0020 only); an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def to_boolean(c: str | Column, default: bool | None = None) -> Column:
    """TRUE/1/YES/Y -> true and FALSE/0/NO/N -> false, ignoring case and spaces; else default."""
    word = F.upper(F.trim(_col(c)))
    parsed = F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(
        word.isin(*FALSE_WORDS), F.lit(False)
    )
    if default is None:
        return parsed.otherwise(F.lit(None).cast("boolean"))
    return parsed.otherwise(F.lit(default))


def strict_decimal(c: str | Column, precision: int = 10, scale: int = 2) -> Column:
    """Parses plain decimal text, rounding half-up to ``scale``; NULL when malformed or too large."""
    text = F.trim(_col(c))
    return F.when(
        text.rlike(DECIMAL_PATTERN), text.try_cast(f"decimal({precision},{scale})")
    )


def strict_int(c: str | Column) -> Column:
    """Parses plain integer text into a 32-bit int; NULL when malformed or out of range."""
    text = F.trim(_col(c))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_utc_timestamp(c: str | Column) -> Column:
    """Parses ISO-8601 text into the UTC instant it names; NULL when malformed or impossible.

    Text without an offset is UTC; an offset converts to UTC. Once the shape is
    validated, fields sit at fixed positions and are assembled with
    ``try_make_timestamp`` in the text's own offset, so the result never depends
    on the session time zone and no date-format parser runs per row.
    """
    text = F.trim(_col(c))
    rest = F.substring(text, 20, 64)
    has_zulu = rest.endswith("Z")
    has_offset = F.substring(rest, -3, 1) == ":"
    zone = F.when(has_offset, F.right(rest, F.lit(6))).otherwise(F.lit("+00:00"))
    zone_len = F.when(has_zulu, 1).when(has_offset, 6).otherwise(0)
    digits = F.when(rest.startswith("."), rest.substr(F.lit(2), F.length(rest) - 1 - zone_len))
    seconds = F.concat(
        F.substring(text, 18, 2), F.lit("."), F.coalesce(F.substring(digits, 1, 6), F.lit("0"))
    )
    parsed = F.try_make_timestamp(
        F.substring(text, 1, 4).cast("int"),
        F.substring(text, 6, 2).cast("int"),
        F.substring(text, 9, 2).cast("int"),
        F.substring(text, 12, 2).cast("int"),
        F.substring(text, 15, 2).cast("int"),
        seconds.cast("decimal(16,6)"),
        zone,
    )
    real_second = F.substring(text, 18, 2).cast("int") < 60
    return F.when(text.rlike(TIMESTAMP_PATTERN) & real_second, parsed)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def parse_calendar_date(
    c: str | Column, formats: Iterable[tuple[str, str]] = DATE_FORMATS
) -> Column:
    """Parses a calendar date trying each (format, shape) in turn; impossible dates give NULL."""
    text = F.trim(_col(c))
    candidates = [
        F.when(text.rlike(shape), F.try_to_date(text, fmt)) for fmt, shape in formats
    ]
    return F.coalesce(*candidates)


def reject_reason(rules: Iterable[tuple[Column, str]]) -> Column:
    """Joins the messages of all broken rules with '; ' in rule order.

    A rule whose condition is NULL is not broken; a clean row gets ''.
    """
    return F.concat_ws("; ", *[F.when(broken, F.lit(message)) for broken, message in rules])
