"""De-identification of the patient extract.

A ``DeidPolicy`` names what to drop, what to tokenize and how to coarsen.  ``deidentify``
applies it as a single projection over the clean raw lines: type repair, tokenizing, zip
truncation and birth-year bucketing are all built-in expressions, so the whole silver build is
one scan, one filter and one code-generated projection with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phi_lakehouse.functions.parsing import strict_bigint, strict_date, strict_double
from phi_lakehouse.functions.tokens import keyed_token, random_token

# Direct identifiers removed from silver.
IDENTIFIER_COLUMNS = (
    "first", "middle", "last", "maiden", "ssn", "passport", "drivers", "prefix", "suffix",
    "address", "lat", "lon",
)

# Dates removed after the birth year is bucketed.
DATE_COLUMNS = ("birthdate", "deathdate")

# The 15 silver columns, in order.
SILVER_COLUMNS = (
    "id", "marital", "race", "ethnicity", "gender", "birthplace", "city", "state", "county",
    "fips", "zip", "healthcare_expenses", "healthcare_coverage", "income", "birth_year_bucket",
)

# Type of each repaired column.
TYPE_REPAIRS = {
    "fips": "bigint",
    "income": "bigint",
    "healthcare_expenses": "double",
    "healthcare_coverage": "double",
}


@dataclass(frozen=True)
class DeidPolicy:
    """What de-identification removes and coarsens.

    ``token`` is ``"keyed"`` (stable pseudonyms that still join) or ``"random"`` (fresh ids
    that link to nothing).  ``extra_drops`` lets a stricter policy remove more, for example
    geography below county level.
    """

    identifiers: tuple[str, ...] = IDENTIFIER_COLUMNS
    dates: tuple[str, ...] = DATE_COLUMNS
    token: str = "keyed"
    zip_digits: int = 3
    bucket_width: int = 5
    type_repairs: dict[str, str] = field(default_factory=lambda: dict(TYPE_REPAIRS))
    extra_drops: tuple[str, ...] = ()

    @property
    def removed_columns(self) -> tuple[str, ...]:
        return tuple(self.identifiers) + tuple(self.dates) + tuple(self.extra_drops)


def repaired(c: str, type_name: str) -> Column:
    """A text column forced to one type; text that does not fit becomes NULL."""
    if type_name == "bigint":
        return strict_bigint(c)
    if type_name == "double":
        return strict_double(c)
    if type_name == "string":
        return F.col(c).cast("string")
    raise ValueError(f"unsupported repair type {type_name}")


def truncated_zip(c: str = "zip", digits: int = 3) -> Column:
    """The first ``digits`` characters of the text, unpadded; NULL stays NULL."""
    return F.substring(F.col(c).cast("string"), 1, digits)


def birth_year_bucket(c: str = "birthdate", width: int = 5) -> Column:
    """The year of a valid ``yyyy-MM-dd`` date rounded down to a multiple of ``width``."""
    y = F.year(strict_date(c))
    return (y - F.pmod(y, F.lit(width))).cast("int")


def deidentify(
    clean: DataFrame, policy: DeidPolicy = DeidPolicy(), key: bytes | None = None, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Projects clean raw patient lines onto the de-identified silver columns.

    Identifiers and dates are simply not selected; the surviving columns are copied
    unchanged apart from the type repairs, the token and the coarsening.  ``carry`` names
    extra input columns passed through after the silver columns, for steps (such as
    erasure) that must still see a raw value before it is dropped.
    """
    if policy.token == "keyed":
        if key is None:
            raise ValueError("keyed tokenizing needs a key")
        token = keyed_token("id", key)
    elif policy.token == "random":
        token = random_token()
    else:
        raise ValueError(f"unknown token kind {policy.token}")
    removed = set(policy.removed_columns)
    out: list[Column] = []
    for name in SILVER_COLUMNS:
        if name in removed:
            continue
        if name == "id":
            out.append(token.alias("id"))
        elif name == "zip":
            out.append(truncated_zip("zip", policy.zip_digits).alias("zip"))
        elif name == "birth_year_bucket":
            out.append(birth_year_bucket("birthdate", policy.bucket_width).alias("birth_year_bucket"))
        elif name in policy.type_repairs:
            out.append(repaired(name, policy.type_repairs[name]).alias(name))
        else:
            out.append(F.col(name).cast("string").alias(name))
    return clean.select(*out, *[F.col(c) for c in carry])


def tokenize_column(df: DataFrame, column: str, key: bytes) -> DataFrame:
    """Replaces one column by its keyed token, keeping column order and every other column."""
    return df.select(*[keyed_token(c, key).alias(c) if c == column else F.col(c) for c in df.columns])


def resolve_types(df: DataFrame, specs: dict[str, str]) -> DataFrame:
    """Forces one type per named column (``bigint``, ``double`` or ``string``); text that does
    not fit becomes NULL.  Other columns are kept as they are, in place."""
    return df.select(*[repaired(c, specs[c]).alias(c) if c in specs else F.col(c) for c in df.columns])


def drop_identifiers(df: DataFrame, columns: tuple[str, ...] = IDENTIFIER_COLUMNS) -> DataFrame:
    """Removes direct identifier columns."""
    return df.drop(*columns)


def drop_dates(df: DataFrame, columns: tuple[str, ...] = DATE_COLUMNS) -> DataFrame:
    """Removes date columns once they have been coarsened."""
    return df.drop(*columns)


def tokenize_keyed(df: DataFrame, column: str, key: bytes) -> DataFrame:
    """Replaces ``column`` by a stable keyed token, so tokenized tables still join."""
    return tokenize_column(df, column, key)


def tokenize_random(df: DataFrame, column: str) -> DataFrame:
    """Replaces ``column`` by a fresh random UUID on every row; no mapping is kept."""
    return df.select(*[random_token().alias(c) if c == column else F.col(c) for c in df.columns])


def truncate_zip(df: DataFrame, column: str = "zip", digits: int = 3) -> DataFrame:
    """Keeps the first ``digits`` characters of a postal code column, unpadded."""
    return df.withColumn(column, truncated_zip(column, digits))


def bucket_birth_year(df: DataFrame, column: str = "birthdate", width: int = 5) -> DataFrame:
    """Adds ``birth_year_bucket``: the birth year rounded down to a multiple of ``width``."""
    return df.withColumn("birth_year_bucket", birth_year_bucket(column, width))
