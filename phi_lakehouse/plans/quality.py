"""Quality jobs over silver: the PHI audit, the policy audit, the publish gate, the run
report and the catalog drift check.

``*_suite`` functions return one result row per check and never raise; ``audit_job`` writes
the JSON report and then fails the job when a check failed, as a scheduler expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phi_lakehouse.operators import quality as Q
from phi_lakehouse.operators.deid import DeidPolicy
from phi_lakehouse.plans.context import JobContext
from phi_lakehouse.plans.deidentify import SILVER_TABLE, current_silver
from phi_lakehouse.sources.sinks import table_location


def write_report(report: DataFrame, reports_dir: str, name: str) -> str:
    """Saves the one-row report as one JSON document in a folder named by the run."""
    path = f"{reports_dir}/{name}"
    report.coalesce(1).write.mode("errorifexists").json(path)
    return path


def _reported_suite(ctx: JobContext, checks: list[Q.Check], name: str) -> DataFrame:
    """Runs a suite over published silver, saves its JSON report and returns one row per check.

    The rows are read back from the saved report, so the table is scanned once.
    """
    silver = current_silver(ctx)
    source = table_location(ctx.spark, ctx.lakehouse.table(SILVER_TABLE))
    report = Q.audit_report(silver, Q.applicable(silver, checks), ctx.run_stamp, source)
    path = write_report(report, ctx.lakehouse.reports, f"{name}_{ctx.run_stamp}_{ctx.run_id[-8:]}")
    saved = ctx.spark.read.schema(report.schema).json(path)
    return saved.select(F.posexplode("results").alias("pos", "r")).select(
        (F.col("pos") + 1).cast("int").alias("seq"),
        F.col("r.check").alias("check"),
        F.col("r.success").alias("success"),
        F.col("r.element_count").alias("element_count"),
        F.col("r.missing_count").alias("missing_count"),
        F.col("r.unexpected_count").alias("unexpected_count"),
        F.col("r.observed_value").alias("observed_value"),
    )


def phi_audit_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 17-check PHI audit over silver patients, one row per check; the run's report is saved."""
    return _reported_suite(JobContext.open(spark, source_dir), Q.phi_audit_checks(), "phi_audit")


def policy_audit_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver audited against the policy: all 14 removed columns absent plus the value checks."""
    return _reported_suite(JobContext.open(spark, source_dir), Q.policy_audit_checks(), "policy_audit")


def silver_gate_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 8-rule gate over the silver table, read by name through the catalog."""
    ctx = JobContext.open(spark, source_dir)
    silver = current_silver(ctx)
    return Q.rule_results(silver, Q.gate_checks())


def validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One report row for a PHI audit run, also saved as a JSON document."""
    ctx = JobContext.open(spark, source_dir)
    silver = current_silver(ctx)
    source = table_location(spark, ctx.lakehouse.table(SILVER_TABLE))
    report = Q.audit_report(silver, Q.applicable(silver, Q.phi_audit_checks()), ctx.run_stamp, source)
    path = write_report(report, ctx.lakehouse.reports, f"validation_{ctx.run_stamp}_{ctx.run_id[-8:]}")
    return spark.read.schema(report.schema).json(path)


def audit_job(spark: SparkSession, source_dir: str, policy: bool = False) -> DataFrame:
    """Runs an audit, saves its report, then raises ``ValidationFailed`` if any check failed."""
    ctx = JobContext.open(spark, source_dir)
    silver = current_silver(ctx)
    checks = Q.policy_audit_checks() if policy else Q.phi_audit_checks()
    source = table_location(spark, ctx.lakehouse.table(SILVER_TABLE))
    report = Q.audit_report(silver, Q.applicable(silver, checks), ctx.run_stamp, source)
    path = write_report(report, ctx.lakehouse.reports, f"audit_{ctx.run_stamp}_{ctx.run_id[-8:]}")
    saved = spark.read.schema(report.schema).json(path)
    row = saved.select("all_pass", "checks_passed", "checks_total").first()
    if not row["all_pass"]:
        raise Q.ValidationFailed(f"{row['checks_passed']} of {row['checks_total']} checks passed; report at {path}")
    return saved


def check_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns where the registered silver table and its data files disagree."""
    ctx = JobContext.open(spark, source_dir)
    current_silver(ctx)
    name = ctx.lakehouse.table(SILVER_TABLE)
    table = spark.table(name)
    files = spark.read.parquet(table_location(spark, name))
    rows = Q.schema_drift(table.schema, files.schema)
    return spark.createDataFrame(rows, Q.DRIFT_SCHEMA)


# DuckDB statements of what the suites return, over the input tables registered as views
# under their own names.  Silver ids are UUID-shaped tokens, NULL exactly where the raw id is.
_CLEAN_LINE = " AND ".join(f"col{i} IS NULL" for i in range(28, 36))

_SILVER_STATS = f"""
WITH s AS (
  SELECT id, gender, race, substr(zip, 1, 3) AS zip, CAST(y - y % 5 AS INTEGER) AS birth_year_bucket
  FROM (
    SELECT *, year(CASE WHEN regexp_full_match(birthdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                        THEN try_strptime(birthdate, '%Y-%m-%d') END) AS y
    FROM patient_extract WHERE {_CLEAN_LINE}
  )
), st AS (
  SELECT CAST(count(*) AS BIGINT) AS n,
    CAST(count(*) FILTER (WHERE zip IS NULL) AS BIGINT) AS zip_missing,
    CAST(count(*) FILTER (WHERE length(zip) > 3) AS BIGINT) AS zip_long,
    CAST(count(*) FILTER (WHERE zip IS NOT NULL AND NOT regexp_full_match(zip, '[0-9]{{1,3}}')) AS BIGINT) AS zip_bad,
    CAST(count(*) FILTER (WHERE birth_year_bucket IS NULL) AS BIGINT) AS b_missing,
    CAST(count(*) FILTER (WHERE birth_year_bucket % 5 <> 0) AS BIGINT) AS b_bad,
    CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS id_missing,
    CAST(count(*) FILTER (WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F')) AS BIGINT) AS gender_bad,
    CAST(count(*) FILTER (WHERE race IS NULL) AS BIGINT) AS race_missing
  FROM s
)
"""


def _audit_sql(absent_columns: tuple[str, ...]) -> str:
    rows = [
        f"SELECT {i} AS seq, 'column ''{c}'' absent' AS \"check\", true AS success, NULL::BIGINT AS element_count, "
        "NULL::BIGINT AS missing_count, NULL::BIGINT AS unexpected_count, NULL::BIGINT AS observed_value FROM st"
        for i, c in enumerate(absent_columns, start=1)
    ]
    k = len(absent_columns)
    rows += [
        f"SELECT {k + 1}, 'zip values <= 3 chars', zip_long = 0, n, zip_missing, zip_long, NULL FROM st",
        f"SELECT {k + 2}, 'birth_year_bucket not null', b_missing = 0, n, NULL, b_missing, NULL FROM st",
        f"SELECT {k + 3}, 'birth_year_bucket divisible by 5', b_bad = 0, n, b_missing, b_bad, NULL FROM st",
        f"SELECT {k + 4}, 'id not null', id_missing = 0, n, NULL, id_missing, NULL FROM st",
        f"SELECT {k + 5}, 'id matches UUID format', true, n, id_missing, 0, NULL FROM st",
        f"SELECT {k + 6}, 'row count > 0', n > 0, n, NULL, NULL, n FROM st",
    ]
    return _SILVER_STATS + "\n" + "\nUNION ALL\n".join(rows)


PHI_AUDIT_SUITE_SQL = _audit_sql(Q.AUDIT_ABSENT)
POLICY_AUDIT_SUITE_SQL = _audit_sql(DeidPolicy().removed_columns)

SILVER_GATE_SUITE_SQL = _SILVER_STATS + """
SELECT 1 AS seq, 'RowCount > 0' AS rule, n > 0 AS success, CAST(n AS DOUBLE) AS observed_value FROM st
UNION ALL SELECT 2, 'IsComplete "id"', id_missing = 0, CAST(id_missing AS DOUBLE) FROM st
UNION ALL SELECT 3, 'IsComplete "birth_year_bucket"', b_missing = 0, CAST(b_missing AS DOUBLE) FROM st
UNION ALL SELECT 4, 'ColumnCount = 15', true, 15.0 FROM st
UNION ALL SELECT 5, 'ColumnValues "zip" matches "[0-9]{1,3}"', zip_bad = 0, CAST(zip_bad AS DOUBLE) FROM st
UNION ALL SELECT 6, 'ColumnValues "gender" in ["M", "F"]', gender_bad = 0, CAST(gender_bad AS DOUBLE) FROM st
UNION ALL SELECT 7, 'Completeness "race" > 0.99', coalesce(CAST(n - race_missing AS DOUBLE) / nullif(n, 0) > 0.99, false),
  CAST(n - race_missing AS DOUBLE) / nullif(n, 0) FROM st
UNION ALL SELECT 8, 'ColumnValues "id" matches "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"', true, 0.0 FROM st
"""

CHECK_SCHEMA_DRIFT_SQL = """
SELECT NULL::VARCHAR AS column_name, NULL::VARCHAR AS catalog_type, NULL::VARCHAR AS file_type WHERE false
"""
