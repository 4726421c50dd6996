"""Profiling jobs over the raw extracts, whole tables, no sampling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from phi_lakehouse.operators import profile as P
from phi_lakehouse.plans.context import JobContext
from phi_lakehouse.sources.raw import ENCOUNTER_FIELDS, OVERFLOW_FIELDS, PATIENT_FIELDS

RAW_TABLES = ("patient_extract", "encounter_extract")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, columns and repeated rows of each raw extract."""
    ctx = JobContext.open(spark, source_dir, keyed=False)
    return _union([P.table_profile(ctx.read(t), t) for t in RAW_TABLES])


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column of each raw extract: type, missing values, exact distinct values."""
    ctx = JobContext.open(spark, source_dir, keyed=False)
    return _union([P.column_profile(ctx.read(t), t) for t in RAW_TABLES])


def profile_columns_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """As ``profile_columns`` with HyperLogLog distinct counts, for very large or wide tables."""
    ctx = JobContext.open(spark, source_dir, keyed=False)
    return _union([P.column_profile(ctx.read(t), t, approximate=True) for t in RAW_TABLES])


def profile_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of the numeric text columns of the patient extract."""
    ctx = JobContext.open(spark, source_dir, keyed=False)
    return P.numeric_profile(ctx.read("patient_extract"))


def profile_numeric_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """As ``profile_numeric`` with sketch quartiles, for very large tables."""
    ctx = JobContext.open(spark, source_dir, keyed=False)
    return P.numeric_profile(ctx.read("patient_extract"), approximate=True)


def profile_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten-bin equal-width histograms of the numeric text columns."""
    ctx = JobContext.open(spark, source_dir, keyed=False)
    return P.histogram(ctx.read("patient_extract"))


def profile_top_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most frequent values of every patient extract column."""
    ctx = JobContext.open(spark, source_dir, keyed=False)
    return P.top_values(ctx.read("patient_extract"))


def profile_associations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric text columns."""
    ctx = JobContext.open(spark, source_dir, keyed=False)
    return P.pearson_pairs(ctx.read("patient_extract"))


def profile_category_associations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cramér's V of every pair of categorical columns."""
    ctx = JobContext.open(spark, source_dir, keyed=False)
    return P.cramers_v_pairs(ctx.read("patient_extract"))


def discover_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient extract columns that probably identify persons, for review."""
    ctx = JobContext.open(spark, source_dir, keyed=False)
    return P.identifier_candidates(ctx.read("patient_extract"))


# DuckDB statements of what the exact profiles return, over the input tables registered as
# views under their own names.  They are generated from the column lists of the extracts.

_PATIENT_COLUMNS = PATIENT_FIELDS + OVERFLOW_FIELDS
_TABLE_COLUMNS = {"patient_extract": _PATIENT_COLUMNS, "encounter_extract": ENCOUNTER_FIELDS}
_DECIMAL_TEXT = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"


def _q(c: str) -> str:
    return '"' + c + '"'


PROFILE_TABLE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, r AS row_count, {len(cols)} AS column_count, d AS distinct_rows, r - d AS duplicate_rows
FROM (SELECT (SELECT CAST(count(*) AS BIGINT) FROM {t}) AS r,
             (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {t})) AS d)"""
    for t, cols in _TABLE_COLUMNS.items()
)

PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, 'string' AS data_type,
  CAST(count(*) FILTER (WHERE {_q(c)} IS NULL) AS BIGINT) AS missing_count,
  count(*) FILTER (WHERE {_q(c)} IS NULL) / count(*) AS missing_share,
  CAST(count(DISTINCT {_q(c)}) AS BIGINT) AS distinct_count,
  CASE WHEN count({_q(c)}) > 0 THEN count(DISTINCT {_q(c)}) / count({_q(c)}) END AS distinct_share
FROM {t}"""
    for t, cols in _TABLE_COLUMNS.items()
    for c in cols
)

_NUMERIC_VALUES = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {i} AS ordinal, {_q(c)} AS t,
  CASE WHEN regexp_full_match({_q(c)}, '{_DECIMAL_TEXT}') THEN try_cast({_q(c)} AS DOUBLE) END AS x
FROM patient_extract"""
    for i, c in enumerate(P.NUMERIC_TEXT_COLUMNS)
)

PROFILE_NUMERIC_SQL = f"""
WITH v AS ({_NUMERIC_VALUES})
SELECT column_name, CAST(count(x) AS BIGINT) AS valid_count,
  CAST(count(*) FILTER (WHERE t IS NOT NULL AND x IS NULL) AS BIGINT) AS invalid_count,
  min(x) AS min_value, max(x) AS max_value, avg(x) AS mean,
  CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75
FROM v GROUP BY column_name, ordinal ORDER BY ordinal
"""

PROFILE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT * FROM ({_NUMERIC_VALUES}) WHERE x IS NOT NULL),
r AS (SELECT column_name, ordinal, min(x) AS mn, max(x) AS mx, (max(x) - min(x)) / 10.0 AS w FROM v GROUP BY column_name, ordinal),
b AS (SELECT column_name, ordinal, mn, mx, w, CAST(unnest(range(1, 11)) AS INTEGER) AS bin FROM r),
c AS (
  SELECT b.column_name, b.bin, count(v.x) AS n
  FROM b LEFT JOIN v ON v.column_name = b.column_name AND (
    CASE WHEN b.w = 0 THEN b.bin = 1
         ELSE v.x >= b.mn + (b.bin - 1) * b.w AND (v.x < b.mn + b.bin * b.w OR b.bin = 10) END)
  GROUP BY b.column_name, b.bin
)
SELECT b.column_name, b.bin, b.mn + (b.bin - 1) * b.w AS lower, b.mn + b.bin * b.w AS upper, CAST(c.n AS BIGINT) AS bin_count
FROM b JOIN c USING (column_name, bin) ORDER BY b.ordinal, b.bin
"""

_VALUE_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i} AS ordinal, {_q(c)} AS value, count(*) AS n FROM patient_extract "
    f"WHERE {_q(c)} IS NOT NULL GROUP BY {_q(c)}"
    for i, c in enumerate(_PATIENT_COLUMNS)
)

PROFILE_TOP_VALUES_SQL = f"""
WITH c AS ({_VALUE_COUNTS}),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS rk FROM c)
SELECT column_name, CAST(rk AS INTEGER) AS value_rank, value, CAST(n AS BIGINT) AS value_count,
  n / (SELECT count(*) FROM patient_extract) AS share
FROM r WHERE rk <= 5 ORDER BY ordinal, rk
"""


def _pairs(columns: tuple[str, ...]) -> list[tuple[str, str]]:
    ordered = sorted(columns)
    return [(a, b) for i, a in enumerate(ordered) for b in ordered[i + 1 :]]


_TYPED = ", ".join(
    f"CASE WHEN regexp_full_match({_q(c)}, '{_DECIMAL_TEXT}') THEN try_cast({_q(c)} AS DOUBLE) END AS {_q(c)}"
    for c in P.NUMERIC_TEXT_COLUMNS
)

PROFILE_ASSOCIATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, CAST(count(*) AS BIGINT) AS pair_count,
  CASE WHEN count(*) >= 2 AND var_pop({_q(a)}) > 0 AND var_pop({_q(b)}) > 0 THEN corr({_q(a)}, {_q(b)}) END AS pearson
FROM (SELECT {_TYPED} FROM patient_extract) WHERE {_q(a)} IS NOT NULL AND {_q(b)} IS NOT NULL"""
    for a, b in _pairs(P.NUMERIC_TEXT_COLUMNS)
)

PROFILE_CATEGORY_ASSOCIATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  WITH cells AS (
    SELECT {_q(a)} AS x, {_q(b)} AS y, CAST(count(*) AS DOUBLE) AS o FROM patient_extract
    WHERE {_q(a)} IS NOT NULL AND {_q(b)} IS NOT NULL GROUP BY 1, 2
  ), t AS (
    SELECT o, sum(o) OVER (PARTITION BY x) AS ri, sum(o) OVER (PARTITION BY y) AS cj, sum(o) OVER () AS n, x, y FROM cells
  ), s AS (
    SELECT max(n) AS n, sum(o * o / (ri * cj)) AS s, count(DISTINCT x) AS r, count(DISTINCT y) AS c FROM t
  )
  SELECT '{a}' AS column_a, '{b}' AS column_b, CAST(coalesce(n, 0) AS BIGINT) AS pair_count,
    CASE WHEN r > 1 AND c > 1 AND n > 0 THEN sqrt(greatest(n * (s - 1), 0) / (n * (least(r, c) - 1))) END AS cramers_v
  FROM s
)"""
    for a, b in _pairs(P.CATEGORICAL_COLUMNS)
)
