"""Data-quality checks over de-identified tables.

A check is a small frozen object.  ``audit_results`` compiles every value check of a suite into
one ``DataFrame.agg`` (a single scan with map-side partial aggregation, whatever the table
size) and turns the one resulting row into one result row per check with ``inline``.  Schema
checks (a column's absence, the column count) read only the schema.  A failed check never
stops the others; ``gate`` raises afterwards when asked to.

Value checks skip NULLs, except the not-null checks, which count them.  Patterns must match
the whole value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from phi_lakehouse.functions.parsing import whole_match
from phi_lakehouse.functions.patterns import UUID_LOWER, UUID_LOWER_ANCHORED, ZIP3
from phi_lakehouse.operators.deid import DeidPolicy

RESULT_FIELDS = "seq int, check string, success boolean, element_count bigint, missing_count bigint, unexpected_count bigint, observed_value bigint"
RULE_FIELDS = "seq int, rule string, success boolean, observed_value double"


class ValidationFailed(RuntimeError):
    """Raised after reporting when a suite has a failed check."""


@dataclass(frozen=True)
class Check:
    """One check.  ``kind`` is one of: absent, max_length, not_null, divisible, matches,
    row_count, in_set, completeness, column_count."""

    kind: str
    name: str
    column: str | None = None
    param: object = None
    optional: bool = False


def absent(column: str) -> Check:
    """The column is absent (names compared case-insensitively)."""
    return Check("absent", f"column '{column}' absent", column)


def max_length(column: str, n: int, name: str | None = None) -> Check:
    """Non-null values are at most ``n`` characters long."""
    return Check("max_length", name or f"{column} values <= {n} chars", column, n)


def not_null(column: str, name: str | None = None) -> Check:
    """The column has no NULL."""
    return Check("not_null", name or f"{column} not null", column)


def divisible(column: str, by: int, name: str | None = None) -> Check:
    """Non-null values are multiples of ``by``."""
    return Check("divisible", name or f"{column} divisible by {by}", column, by)


def matches(column: str, pattern: str, name: str | None = None) -> Check:
    """Non-null values match ``pattern`` as a whole."""
    return Check("matches", name or f"{column} matches {pattern}", column, pattern)


def row_count_positive(name: str = "row count > 0") -> Check:
    """The table has at least one row."""
    return Check("row_count", name)


def in_set(column: str, values: Sequence[str], name: str | None = None) -> Check:
    """Non-null values are one of ``values``, compared exactly."""
    return Check("in_set", name or f"{column} in {list(values)}", column, tuple(values))


def completeness_above(column: str, threshold: float, name: str | None = None) -> Check:
    """The non-null share of the column is strictly above ``threshold``."""
    return Check("completeness", name or f"completeness {column} > {threshold}", column, threshold)


def column_count(n: int, name: str | None = None) -> Check:
    """The table has exactly ``n`` columns."""
    return Check("column_count", name or f"column count = {n}", None, n)


# Columns the 17-check audit requires to be absent, in its order.
AUDIT_ABSENT = ("first", "middle", "last", "ssn", "passport", "prefix", "suffix", "lat", "lon", "birthdate", "deathdate")


def value_checks() -> list[Check]:
    """The six value checks shared by the PHI and policy audits, in order."""
    return [
        Check("max_length", "zip values <= 3 chars", "zip", 3, optional=True),
        not_null("birth_year_bucket", "birth_year_bucket not null"),
        divisible("birth_year_bucket", 5, "birth_year_bucket divisible by 5"),
        not_null("id", "id not null"),
        matches("id", UUID_LOWER, "id matches UUID format"),
        row_count_positive("row count > 0"),
    ]


def phi_audit_checks() -> list[Check]:
    """The 17-check PHI audit."""
    return [absent(c) for c in AUDIT_ABSENT] + value_checks()


def policy_audit_checks(policy: DeidPolicy = DeidPolicy()) -> list[Check]:
    """Absence of every column the policy removes, then the six value checks."""
    return [absent(c) for c in policy.removed_columns] + value_checks()


def gate_checks() -> list[Check]:
    """The 8-rule gate run before silver is published."""
    return [
        row_count_positive("RowCount > 0"),
        not_null("id", 'IsComplete "id"'),
        not_null("birth_year_bucket", 'IsComplete "birth_year_bucket"'),
        column_count(15, "ColumnCount = 15"),
        matches("zip", ZIP3, 'ColumnValues "zip" matches "[0-9]{1,3}"'),
        in_set("gender", ("M", "F"), 'ColumnValues "gender" in ["M", "F"]'),
        completeness_above("race", 0.99, 'Completeness "race" > 0.99'),
        matches("id", UUID_LOWER_ANCHORED.strip("^$"), f'ColumnValues "id" matches "{UUID_LOWER_ANCHORED}"'),
    ]


def applicable(df: DataFrame, checks: Sequence[Check]) -> list[Check]:
    """Drops optional checks whose column is missing (for example zip in the audit)."""
    return [ch for ch in checks if not (ch.optional and not _present(df, ch.column))]


def _present(df: DataFrame, column: str | None) -> bool:
    return column is not None and column.lower() in {c.lower() for c in df.columns}


def _resolve(df: DataFrame, column: str) -> Column:
    for c in df.columns:
        if c.lower() == column.lower():
            return F.col(c)
    raise KeyError(column)


def _offending(df: DataFrame, check: Check) -> Column | None:
    """Predicate of a non-null value that breaks the check."""
    c = _resolve(df, check.column)
    if check.kind == "max_length":
        return F.length(c) > F.lit(check.param)
    if check.kind == "divisible":
        return F.pmod(c, F.lit(check.param)) != F.lit(0)
    if check.kind == "matches":
        return ~whole_match(c, check.param)
    if check.kind == "in_set":
        return ~c.isin(*check.param)
    return None


def broken_rules(df: DataFrame, checks: Sequence[Check]) -> Column:
    """The names of the checks that a row breaks, in the order of ``checks``.

    Only checks that judge single rows take part; those of counts, shares and columns don't.
    """
    names = []
    for check in checks:
        if check.kind not in ("max_length", "not_null", "divisible", "matches", "in_set") or not _present(df, check.column):
            continue
        bad = _resolve(df, check.column).isNull() if check.kind == "not_null" else F.coalesce(_offending(df, check), F.lit(False))
        names.append(F.when(bad, F.lit(check.name)))
    return F.array_compact(F.array(*names)) if names else F.array().cast("array<string>")


def _aggregates(df: DataFrame, checks: Sequence[Check]) -> list[Column]:
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, ch in enumerate(checks):
        if ch.kind in ("absent", "row_count", "column_count") or not _present(df, ch.column):
            continue
        c = _resolve(df, ch.column)
        aggs.append(F.count_if(c.isNull()).alias(f"_missing{i}"))
        bad = _offending(df, ch)
        if bad is not None:
            aggs.append(F.count_if(c.isNotNull() & bad).alias(f"_bad{i}"))
    return aggs


def _stats(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    return df.agg(*_aggregates(df, checks))


def _null_long() -> Column:
    return F.lit(None).cast("bigint")


def _audit_struct(df: DataFrame, i: int, ch: Check) -> Column:
    seq = i + 1
    rows = F.col("_rows")
    present = _present(df, ch.column)
    if ch.kind == "absent":
        return F.struct(
            F.lit(seq).alias("seq"), F.lit(ch.name).alias("check"), F.lit(not present).alias("success"),
            _null_long().alias("element_count"), _null_long().alias("missing_count"),
            _null_long().alias("unexpected_count"), _null_long().alias("observed_value"),
        )
    if ch.kind == "row_count":
        return F.struct(
            F.lit(seq).alias("seq"), F.lit(ch.name).alias("check"), (rows > 0).alias("success"),
            rows.alias("element_count"), _null_long().alias("missing_count"),
            _null_long().alias("unexpected_count"), rows.alias("observed_value"),
        )
    if not present:
        return F.struct(
            F.lit(seq).alias("seq"), F.lit(ch.name).alias("check"), F.lit(False).alias("success"),
            rows.alias("element_count"), _null_long().alias("missing_count"),
            _null_long().alias("unexpected_count"), _null_long().alias("observed_value"),
        )
    missing = F.col(f"_missing{i}")
    if ch.kind == "not_null":
        return F.struct(
            F.lit(seq).alias("seq"), F.lit(ch.name).alias("check"), (missing == 0).alias("success"),
            rows.alias("element_count"), _null_long().alias("missing_count"),
            missing.alias("unexpected_count"), _null_long().alias("observed_value"),
        )
    bad = F.col(f"_bad{i}")
    return F.struct(
        F.lit(seq).alias("seq"), F.lit(ch.name).alias("check"), (bad == 0).alias("success"),
        rows.alias("element_count"), missing.alias("missing_count"),
        bad.alias("unexpected_count"), _null_long().alias("observed_value"),
    )


def _result_structs(df: DataFrame, checks: Sequence[Check]) -> list[Column]:
    return [_audit_struct(df, i, ch) for i, ch in enumerate(checks)]


def audit_results(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One row per check in order: seq, check, success and its counts.  One scan of ``df``."""
    structs = _result_structs(df, checks)
    return _stats(df, checks).select(F.inline(F.array(*structs)))


def audit_report(df: DataFrame, checks: Sequence[Check], run_stamp: str, source: str) -> DataFrame:
    """One report row: run time, source, counts, verdict and every check's result in order."""
    structs = _result_structs(df, checks)
    stats = _stats(df, checks).select("_rows", F.array(*structs).alias("_results"))
    passed = F.aggregate(F.col("_results"), F.lit(0).cast("bigint"), lambda acc, r: acc + F.when(r["success"], 1).otherwise(0))
    results = F.transform(
        F.col("_results"),
        lambda r: F.struct(
            r["check"].alias("check"), r["success"].alias("success"), r["element_count"].alias("element_count"),
            r["missing_count"].alias("missing_count"), r["unexpected_count"].alias("unexpected_count"),
            r["observed_value"].alias("observed_value"),
        ),
    )
    return stats.select(
        F.lit(run_stamp).alias("run_timestamp"),
        F.lit(source).alias("source"),
        F.col("_rows").alias("row_count"),
        passed.alias("checks_passed"),
        F.size("_results").cast("bigint").alias("checks_total"),
        (passed == F.size("_results")).alias("all_pass"),
        results.alias("results"),
    )


def _rule_struct(df: DataFrame, i: int, ch: Check) -> Column:
    seq = i + 1
    rows = F.col("_rows")
    present = _present(df, ch.column)
    observed: Column
    success: Column
    if ch.kind == "row_count":
        observed, success = rows.cast("double"), rows > 0
    elif ch.kind == "column_count":
        n = len(df.columns)
        observed, success = F.lit(float(n)), F.lit(n == ch.param)
    elif not present:
        observed, success = F.lit(None).cast("double"), F.lit(False)
    else:
        missing = F.col(f"_missing{i}")
        if ch.kind == "not_null":
            observed, success = missing.cast("double"), missing == 0
        elif ch.kind == "completeness":
            share = F.try_divide((rows - missing).cast("double"), rows.cast("double"))
            observed, success = share, F.coalesce(share > F.lit(ch.param), F.lit(False))
        else:
            bad = F.col(f"_bad{i}")
            observed, success = bad.cast("double"), bad == 0
    return F.struct(
        F.lit(seq).alias("seq"), F.lit(ch.name).alias("rule"), success.alias("success"), observed.alias("observed_value")
    )


def rule_results(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Rule-style results (seq, rule, success, observed_value); one scan of ``df``."""
    structs = [_rule_struct(df, i, ch) for i, ch in enumerate(checks)]
    return _stats(df, checks).select(F.inline(F.array(*structs)))


def gate(results: DataFrame) -> None:
    """Raises ``ValidationFailed`` when any result row has ``success`` false."""
    failed = results.where(~F.coalesce(F.col("success"), F.lit(False)))
    names = [r[0] for r in failed.select(failed.columns[1]).collect()]
    if names:
        raise ValidationFailed("failed checks: " + ", ".join(names))


def no_raw_ids(silver: DataFrame, raw: DataFrame, silver_col: str = "id", raw_col: str = "id") -> DataFrame:
    """One row: how many silver ids equal some raw id, exactly and case-sensitively."""
    raw_ids = raw.where(F.col(raw_col).isNotNull()).select(F.col(raw_col).alias("_raw_id")).distinct()
    looked_up = silver.select(F.col(silver_col).alias("_sid")).join(
        raw_ids.withColumn("_hit", F.lit(1)), F.col("_sid") == F.col("_raw_id"), "left"
    )
    stats = looked_up.agg(F.count(F.lit(1)).alias("element_count"), F.count("_hit").alias("unexpected_count"))
    return stats.select(
        F.lit("no raw id survives").alias("check"),
        (F.col("unexpected_count") == 0).alias("success"),
        "element_count",
        "unexpected_count",
    )


def schema_drift(catalog_schema: StructType, file_schema: StructType) -> list[tuple[str, str | None, str | None]]:
    """Columns, compared case-insensitively, missing on one side or typed differently."""
    cat = {f.name.lower(): f.dataType.simpleString() for f in catalog_schema.fields}
    fil = {f.name.lower(): f.dataType.simpleString() for f in file_schema.fields}
    out = []
    for name in sorted(set(cat) | set(fil)):
        if cat.get(name) != fil.get(name):
            out.append((name, cat.get(name), fil.get(name)))
    return out


DRIFT_SCHEMA = StructType(
    [
        StructField("column_name", StringType()),
        StructField("catalog_type", StringType()),
        StructField("file_type", StringType()),
    ]
)


def validation_summary(results: DataFrame) -> DataFrame:
    """One row: checks passed, checks run and whether all passed."""
    return results.agg(
        F.count_if(F.coalesce(F.col("success"), F.lit(False))).alias("checks_passed"),
        F.count(F.lit(1)).alias("checks_total"),
    ).withColumn("all_pass", F.col("checks_passed") == F.col("checks_total"))
