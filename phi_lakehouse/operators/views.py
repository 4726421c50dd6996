"""Role-specific projections of de-identified patients.

Views shape data; they do not enforce access.  Each view is an allow-list projection, so a
column added to silver later is not exposed until it is granted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the analyst view, in order.
DEMOGRAPHIC_COLUMNS = ("id", "gender", "race", "ethnicity", "state", "zip", "birth_year_bucket")

# Columns of the finance view, in order.
FINANCIAL_COLUMNS = ("id", "income", "healthcare_expenses", "healthcare_coverage")

DEMOGRAPHICS_VIEW = "vw_patient_demographics"
FINANCIALS_VIEW = "vw_patient_financials"


class UnknownRole(LookupError):
    """The role has no grants."""


def project(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Exactly ``columns``, in that order."""
    return df.select(*[F.col(c) for c in columns])


def create_view(spark: SparkSession, view: str, table: str, columns: tuple[str, ...] | list[str]) -> None:
    """Creates or replaces a catalog view exposing only ``columns`` of ``table``."""
    cols = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {cols} FROM {table}")


def rare_groups(df: DataFrame, columns: tuple[str, ...] | list[str], k: int, subject: str = "id") -> DataFrame:
    """Combinations of ``columns`` that fewer than ``k`` distinct subjects share, with their number
    as ``patients``.  NULL is a value of its own; text is compared exactly."""
    return df.groupBy(*columns).agg(F.count_distinct(subject).alias("patients")).where(F.col("patients") < k)


def without_groups(df: DataFrame, groups: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Rows of ``df`` whose combination of ``columns`` is not in ``groups``."""
    # As JSON with its nulls, a combination is one value that joins like any other.
    combination = lambda: F.to_json(F.array(*[F.col(c).cast("string") for c in columns]))
    left_out = groups.select(combination().alias("left_out"))
    return df.withColumn("combination", combination()).join(left_out, F.col("combination") == F.col("left_out"), "left_anti").select(df.columns)


def granted_columns(grants: DataFrame, role: str) -> list[str]:
    """The role's columns in grant order.  Grants are a short allow-list, read on the driver."""
    rows = (
        grants.where(F.col("role") == F.lit(role))
        .select("column_name", "column_order")
        .distinct()
        .orderBy("column_order", "column_name")
        .collect()
    )
    if not rows:
        raise UnknownRole(f"role {role!r} has no grants")
    names: list[str] = []
    for r in rows:
        if r["column_name"] not in names:
            names.append(r["column_name"])
    return names


def project_for_role(df: DataFrame, grants: DataFrame, role: str) -> DataFrame:
    """The columns granted to ``role``, in grant order; a role without grants is an error."""
    return project(df, granted_columns(grants, role))
