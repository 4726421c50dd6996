"""Type inference for raw text columns.

Every candidate type of every column is tested in one aggregation pass: for each column the
pass counts the non-empty values that break each candidate.  The inferred type is the first
candidate (bigint, double, date, timestamp) that no value breaks, else string.  Values are
judged as stored, without trimming; a whole number with a leading zero stays text, so postal
codes keep their zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phi_lakehouse.functions.parsing import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    strict_bigint,
    strict_date,
    strict_double,
    strict_utc_timestamp,
)

CANDIDATES = ("bigint", "double", "date", "timestamp")
LEADING_ZERO = r"\A-?0[0-9]"


def fits(c: Column, type_name: str) -> Column:
    """Whether a non-empty text value can be read as ``type_name``."""
    if type_name == "bigint":
        return c.rlike(INTEGER_TEXT) & strict_bigint(c).isNotNull() & ~c.rlike(LEADING_ZERO)
    if type_name == "double":
        return c.rlike(DECIMAL_TEXT) & strict_double(c).isNotNull()
    if type_name == "date":
        return strict_date(c).isNotNull()
    if type_name == "timestamp":
        return strict_utc_timestamp(c).isNotNull()
    raise ValueError(type_name)


def infer_types(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, ordinal, inferred_type.

    The table is read once in long form, (column, value), and grouped by column, so the
    candidate tests are five small aggregates whatever the table's width.
    """
    cols = list(df.columns)
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], cols, "column_name", "v")
    v = F.col("v")
    present = v.isNotNull() & (v != F.lit(""))
    stats = long.where(present).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(~fits(v, t)).alias(f"_{t}") for t in CANDIDATES]
    )
    inferred = F.lit("string")
    for t in reversed(CANDIDATES):
        inferred = F.when(F.col(f"_{t}") == 0, F.lit(t)).otherwise(inferred)
    inferred = F.when(F.coalesce(F.col("_n"), F.lit(0)) == 0, F.lit("string")).otherwise(inferred)
    order = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "ordinal int, column_name string")
    return (
        order.join(stats, "column_name", "left")
        .orderBy("ordinal")
        .select(F.lit(table_name).alias("table_name"), "column_name", "ordinal", inferred.alias("inferred_type"))
    )


def typed_expression(column: str, type_name: str) -> str:
    """SQL text reading a text column as ``type_name``; values that do not fit become NULL."""
    q = f"`{column}`"
    if type_name == "bigint":
        return f"CASE WHEN {q} RLIKE '\\\\A-?[0-9]+\\\\z' THEN try_cast({q} AS BIGINT) END AS {q}"
    if type_name == "double":
        return (
            f"CASE WHEN {q} RLIKE '\\\\A[+-]?([0-9]+(\\\\.[0-9]*)?|\\\\.[0-9]+)([eE][+-]?[0-9]+)?\\\\z' "
            f"THEN try_cast({q} AS DOUBLE) END AS {q}"
        )
    if type_name == "date":
        return f"CASE WHEN {q} RLIKE '\\\\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\\\z' THEN try_to_date({q}, 'yyyy-MM-dd') END AS {q}"
    if type_name == "timestamp":
        return (
            f"CASE WHEN {q} RLIKE '\\\\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z\\\\z' "
            f"THEN try_to_timestamp({q}, \"yyyy-MM-dd'T'HH:mm:ssX\") END AS {q}"
        )
    return q
