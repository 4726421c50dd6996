"""The whole lakehouse refresh.

Stages run in order: quarantine (appended first), silver (staged in a version folder that
nothing reads yet), gate (the 8-rule suite on the staged data), then — only if the gate
passed — publish silver by repointing its catalog table, replace consent, create both views
and publish a new gold version.  A failed gate publishes nothing, so silver, consent and gold
keep their previous versions; a crash between stages leaves the staged folder unreferenced,
never a half-written published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phi_lakehouse.operators import consent as C
from phi_lakehouse.operators import quality as Q
from phi_lakehouse.operators import readmission as R
from phi_lakehouse.plans.consent import _replace_consent
from phi_lakehouse.plans.context import JobContext
from phi_lakehouse.plans.deidentify import (
    BUILT_FROM, ERASURE, SILVER_TABLE, append_quarantine, quarantine_without_erased, silver_frame, silver_without_erased, source_version,
)
from phi_lakehouse.plans.views import create_views
from phi_lakehouse.plans.quality import _SILVER_STATS
from phi_lakehouse.plans.readmission import GOLD_TABLE, READMISSION_SUMMARY_SQL
from phi_lakehouse.sources.sinks import register_table, set_properties

STAGE_SCHEMA = "stage string, status string, row_count bigint"


class GateFailed(RuntimeError):
    """The gate rejected the staged silver table; nothing new was published."""


def run_refresh(ctx: JobContext, leave_out_erased: bool = False) -> tuple[DataFrame, bool]:
    """Runs every stage and returns (stage report, gate passed).

    With ``leave_out_erased``, subjects that were ever erased stay out of quarantine, silver
    and all that is made from silver.
    """
    spark = ctx.spark
    report: list[tuple[str, str, int | None]] = []

    quarantined = append_quarantine(ctx, quarantine_without_erased(ctx) if leave_out_erased else None).count()
    report.append(("quarantine", "written", quarantined))

    staged_path = ctx.lakehouse.versioned("silver", SILVER_TABLE, ctx.run_id)
    silver = silver_without_erased(ctx) if leave_out_erased else silver_frame(ctx)
    built_from = ERASURE if leave_out_erased else source_version(ctx)
    silver.write.mode("errorifexists").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    silver_rows = staged.count()

    passed = Q.rule_results(staged, Q.gate_checks()).where("NOT success").isEmpty()
    if not passed:
        report.append(("silver", "staged", silver_rows))
        report.append(("gate", "failed", None))
        report += [(s, "skipped", None) for s in ("consent", "views", "gold")]
        return _log_report(ctx, report), False

    ctx.lakehouse.ensure_database(spark)
    register_table(spark, ctx.lakehouse.table(SILVER_TABLE), staged_path)
    set_properties(spark, ctx.lakehouse.table(SILVER_TABLE), {BUILT_FROM: built_from})
    silver = spark.table(ctx.lakehouse.table(SILVER_TABLE))
    report.append(("silver", "written", silver_rows))
    report.append(("gate", "passed", None))

    consent = _replace_consent(ctx, C.default_consent(silver, ctx.run_ts))
    report.append(("consent", "written", consent.count()))

    create_views(ctx)
    report.append(("views", "written", None))

    gold = ctx.publish(R.readmission_summary(ctx.read("encounter_extract"), silver, ctx.require_key()), "gold", GOLD_TABLE)
    report.append(("gold", "written", gold.count()))
    return _log_report(ctx, report), True


def _log_report(ctx: JobContext, report: list[tuple[str, str, int | None]]) -> DataFrame:
    """Appends the stage report to the refresh log and returns this run's rows."""
    path = ctx.lakehouse.path("logs", "refresh_runs")
    rows = ctx.spark.createDataFrame(
        [(ctx.run_id, i, *r) for i, r in enumerate(report)], "run_id string, stage_order int, " + STAGE_SCHEMA
    )
    rows.coalesce(1).write.mode("append").parquet(path)
    this_run = ctx.spark.read.parquet(path).where(f"run_id = '{ctx.run_id}'")
    return this_run.orderBy("stage_order").select("stage", "status", "row_count")


def lakehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stage report of one refresh; a failed gate shows as 'failed' and 'skipped' rows."""
    report, _ = run_refresh(JobContext.open(spark, source_dir))
    return report


def lakehouse_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The refresh as a scheduled job: reports its stages, then fails if the gate failed.

    Subjects of earlier erasures do not come back."""
    ctx = JobContext.open(spark, source_dir)
    report, passed = run_refresh(ctx, leave_out_erased=True)
    if not passed:
        raise GateFailed(f"gate failed in run {ctx.run_id}; nothing was published")
    return report


# A DuckDB statement of the stage report, over the input tables registered as views under
# their own names: the gate's rules decide whether the later stages write or are skipped.
def _refresh_sql() -> str:
    gate = """
      n > 0 AND id_missing = 0 AND b_missing = 0 AND zip_bad = 0 AND gender_bad = 0
      AND coalesce(CAST(n - race_missing AS DOUBLE) / nullif(n, 0) > 0.99, false)
    """
    clean = " AND ".join(f"col{i} IS NULL" for i in range(28, 36))
    return f"""{_SILVER_STATS},
q AS (SELECT CAST(count(*) AS BIGINT) AS quarantined FROM patient_extract WHERE NOT ({clean})),
g AS (SELECT CAST(count(*) AS BIGINT) AS cohorts FROM ({READMISSION_SUMMARY_SQL})),
v AS (SELECT st.*, q.quarantined, g.cohorts, ({gate}) AS passed FROM st, q, g)
SELECT 'quarantine' AS stage, 'written' AS status, quarantined AS row_count FROM v
UNION ALL SELECT 'silver', CASE WHEN passed THEN 'written' ELSE 'staged' END, n FROM v
UNION ALL SELECT 'gate', CASE WHEN passed THEN 'passed' ELSE 'failed' END, NULL FROM v
UNION ALL SELECT 'consent', CASE WHEN passed THEN 'written' ELSE 'skipped' END, CASE WHEN passed THEN n END FROM v
UNION ALL SELECT 'views', CASE WHEN passed THEN 'written' ELSE 'skipped' END, NULL FROM v
UNION ALL SELECT 'gold', CASE WHEN passed THEN 'written' ELSE 'skipped' END, CASE WHEN passed THEN cohorts END FROM v
"""


LAKEHOUSE_REFRESH_SQL = _refresh_sql()
