"""Strict text-to-type parsing as built-in column expressions.

Raw extracts deliver every field as text.  Spark's casts are lenient (they trim white space,
accept ``+1``, ``1d``, ``NaN`` or ``2020-1-5``), so each parser first checks the whole value
against the exact textual form and only then casts.  Text that does not fit becomes NULL and
the row stays.  Patterns are anchored with ``\\A`` and ``\\z`` because ``$`` would also accept
a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value textual forms accepted by the parsers.
INTEGER_TEXT = r"\A-?[0-9]+\z"
SIGNED_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
UTC_TIMESTAMP_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_match(c: str | Column, pattern: str) -> Column:
    """True when the entire value matches ``pattern`` (NULL stays NULL)."""
    return _col(c).rlike(r"\A(?:" + pattern + r")\z")


def strict_bigint(c: str | Column) -> Column:
    """Optional minus sign and digits, within 64 bits; anything else is NULL."""
    col = _col(c)
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("bigint"))


def strict_double(c: str | Column) -> Column:
    """A decimal number with optional sign, fraction and exponent; anything else is NULL."""
    col = _col(c)
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast("double"))


def strict_date(c: str | Column) -> Column:
    """A valid calendar date written ``yyyy-MM-dd``; anything else is NULL."""
    col = _col(c)
    return F.when(col.rlike(DATE_TEXT), F.try_to_date(col, "yyyy-MM-dd"))


def strict_utc_timestamp(c: str | Column) -> Column:
    """A valid instant written ``yyyy-MM-ddTHH:mm:ssZ`` (UTC); anything else is NULL.

    The ``X`` pattern letter reads ``Z`` as a zero offset, so the result does not depend on
    the session time zone.
    """
    col = _col(c)
    return F.when(col.rlike(UTC_TIMESTAMP_TEXT), F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def utc_day_number(ts: str | Column) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC calendar date, independent of session zone."""
    return F.floor(F.unix_seconds(_col(ts)) / F.lit(SECONDS_PER_DAY)).cast("bigint")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), utc_day_number(ts).cast("int"))


def utc_calendar_days_between(later: str | Column, earlier: str | Column) -> Column:
    """UTC date of ``later`` minus UTC date of ``earlier``, in days; may be negative."""
    return (utc_day_number(later) - utc_day_number(earlier)).cast("int")


def is_blank(c: str | Column) -> Column:
    """NULL, empty or only white space."""
    col = _col(c)
    return col.isNull() | col.rlike(r"\A\s*\z")
