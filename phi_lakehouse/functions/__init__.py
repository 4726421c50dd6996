"""Column-expression builders shared by the operators."""

from phi_lakehouse.functions.parsing import (
    is_blank,
    strict_bigint,
    strict_date,
    strict_double,
    strict_utc_timestamp,
    utc_calendar_days_between,
    utc_date,
    utc_day_number,
    whole_match,
)
from phi_lakehouse.functions.tokens import keyed_token, random_token

__all__ = [
    "is_blank",
    "keyed_token",
    "random_token",
    "strict_bigint",
    "strict_date",
    "strict_double",
    "strict_utc_timestamp",
    "utc_calendar_days_between",
    "utc_date",
    "utc_day_number",
    "whole_match",
]
