"""Erasure from every stored table at once, and rebuilding tables from what an erasure left.

``erase_everywhere`` cleans the raw extracts and quarantine and derives silver, consent and gold
from them.  All new versions are written first; then all tables are switched together, so a
failure at any step leaves every old table as it was.  Subjects of earlier requests stay out as
well, also if those requests are no longer among the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phi_lakehouse.operators import consent as C
from phi_lakehouse.operators import erasure as E
from phi_lakehouse.operators import readmission as R
from phi_lakehouse.operators import views as V
from phi_lakehouse.operators.deid import DeidPolicy, deidentify
from phi_lakehouse.operators.ingest import drop_overflow, malformed_predicate, split_malformed, stamp_quarantine
from phi_lakehouse.plans.consent import CONSENT_TABLE
from phi_lakehouse.plans.context import JobContext
from phi_lakehouse.plans.deidentify import BUILT_FROM, ERASURE, SILVER_TABLE, erased_subjects, quarantine_path, record_erased
from phi_lakehouse.plans.erasure import LOG_SCHEMA, ErasureCheckFailed, existing_rows
from phi_lakehouse.plans.readmission import GOLD_TABLE
from phi_lakehouse.plans.registration import raw_table
from phi_lakehouse.plans.views import create_views
from phi_lakehouse.sources.raw import OVERFLOW_FIELDS, PATIENT_RAW_SCHEMA, scan_table
from phi_lakehouse.sources.sinks import append_if_any, set_properties, switch_tables

ENCOUNTERS_TABLE = "encounters"


class _Versions:
    """New versions of several tables, written one by one and published together."""

    def __init__(self, ctx: JobContext, table_format: str = "parquet"):
        self.ctx, self.format, self.paths = ctx, table_format, {}

    def write(self, df: DataFrame, zone: str, folder: str, table: str) -> DataFrame:
        """Writes a version that nothing reads yet, and reads it back."""
        path = self.ctx.lakehouse.versioned(zone, folder, self.ctx.run_id)
        df.write.format(self.format).mode("errorifexists").save(path)
        self.paths[self.ctx.lakehouse.table(table)] = path
        return self.ctx.spark.read.format(self.format).load(path)

    def publish(self) -> None:
        self.ctx.lakehouse.ensure_database(self.ctx.spark)
        switch_tables(self.ctx.spark, self.paths, self.format)


def erase_everywhere(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every stored table before and after all erasure requests were carried through.

    Requests are added to the list of erased subjects, and everyone on it is left out.  The
    quarantine keeps the cleaned lines of earlier runs; its figures count this run's lines.
    """
    ctx = JobContext.open(spark, source_dir)
    record_erased(ctx, E.requested_subjects(ctx.read("erasure_requests")).where(F.col(E.SUBJECT) != ""))
    subjects = erased_subjects(ctx)
    patients, encounters = raw_table(ctx, "patient_extract"), raw_table(ctx, "encounter_extract")
    key, fields = ctx.require_key(), PATIENT_RAW_SCHEMA.names
    new = _Versions(ctx)

    kept = new.write(E.erase_containing(patients, subjects, fields), "raw", "patients", "patients_raw")
    kept_encounters = new.write(E.erase_by_key(encounters, subjects, "PATIENT"), "raw", "encounters", "encounters_raw")
    clean, bad = split_malformed(kept)
    quarantine, earlier = stamp_quarantine(bad, ctx.run_ts), existing_rows(spark, quarantine_path(ctx))
    if earlier is not None:
        quarantine = E.erase_containing(earlier, subjects, fields).unionByName(quarantine)
    new.write(quarantine, "quarantine", "patients", "patients_quarantine")
    silver = new.write(deidentify(drop_overflow(clean), DeidPolicy(), key), "silver", "patients", SILVER_TABLE)
    consent = new.write(C.default_consent(silver, ctx.run_ts).hint("rebalance"), "silver", CONSENT_TABLE, CONSENT_TABLE)
    gold = new.write(R.readmission_summary(kept_encounters, silver, key), "gold", GOLD_TABLE, GOLD_TABLE)

    whole_silver = deidentify(drop_overflow(split_malformed(patients)[0]), DeidPolicy(), key)
    rows = lambda df: df.agg(F.count("*"), F.count_if(malformed_predicate(OVERFLOW_FIELDS))).first()
    (lines, malformed), (lines_left, malformed_left) = rows(patients), rows(kept)
    counts = {
        "patient_extract": (lines, lines_left),
        "encounter_extract": (encounters.count(), kept_encounters.count()),
        "quarantine": (malformed, malformed_left),
        "patients": (lines - malformed, silver.count()),
        "dim_patient_consent": (lines - malformed, consent.count()),
        "readmission_summary": (R.readmission_summary(encounters, whole_silver, key).count(), gold.count()),
    }
    wrong = [name for name, (before, after) in counts.items() if after > before]
    if wrong:
        raise ErasureCheckFailed(f"more rows after the erasure than before: {', '.join(wrong)}")
    new.publish()
    set_properties(spark, ctx.lakehouse.table(SILVER_TABLE), {BUILT_FROM: ERASURE})
    set_properties(spark, ctx.lakehouse.table(CONSENT_TABLE), C.CONSENT_PROPERTIES)

    requested = subjects.count()
    log = [(name, requested, None, before - after, ctx.run_time) for name, (before, after) in counts.items()]
    append_if_any(spark.createDataFrame(log, LOG_SCHEMA), ctx.lakehouse.erasure_log)
    result = [(name, *pair) for name, pair in counts.items()]
    return spark.createDataFrame(result, "table_name string, rows_before bigint, rows_after bigint")


def rebuild_from_silver(
    spark: SparkSession, source_dir: str, table_format: str = "parquet", catalog: str | None = None
) -> DataFrame:
    """Consent, both reader views and gold, made anew from published silver and encounters.

    Reads the tables ``patients`` and ``encounters`` by name, as erasures left them; the raw
    extracts are not read and silver is not written.  Without ``catalog``, new versions are
    folders of ``table_format`` behind the session's own catalog.  With it, the tables are
    created or replaced in that catalog, which must support this.
    """
    ctx = JobContext.open(spark, source_dir, keyed=False)
    silver = scan_table(spark, ctx.lakehouse.table(SILVER_TABLE))
    encounters = scan_table(spark, ctx.lakehouse.table(ENCOUNTERS_TABLE))
    consent = C.default_consent(silver, ctx.run_ts).hint("rebalance")
    # Encounters hold tokens already, so they meet silver ids as they are.
    gold = R.readmission_summary(encounters, silver, None)
    if catalog is None:
        new = _Versions(ctx, table_format)
        consent = new.write(consent, "silver", CONSENT_TABLE, CONSENT_TABLE)
        gold = new.write(gold, "gold", GOLD_TABLE, GOLD_TABLE)
        new.publish()
        set_properties(spark, ctx.lakehouse.table(CONSENT_TABLE), C.CONSENT_PROPERTIES)
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {catalog}.{ctx.lakehouse.database}")
        for name, df, properties in ((CONSENT_TABLE, consent, C.CONSENT_PROPERTIES), (GOLD_TABLE, gold, {})):
            writer = df.writeTo(f"{catalog}.{ctx.lakehouse.table(name)}").using(table_format)
            for option, value in properties.items():
                writer = writer.tableProperty(option, value)
            writer.createOrReplace()
        consent, gold = (spark.table(f"{catalog}.{ctx.lakehouse.table(name)}") for name in (CONSENT_TABLE, GOLD_TABLE))
    create_views(ctx)

    def described(name: str, df: DataFrame) -> DataFrame:
        none = F.lit(None).cast("bigint").alias("encounters")
        return df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"), F.count_distinct("id").alias("patients"), none)

    total = F.coalesce(F.sum("total_encounters"), F.lit(0)).cast("bigint").alias("encounters")
    of_gold = gold.agg(F.lit(GOLD_TABLE).alias("table_name"), F.count("*").alias("row_count"), F.lit(None).cast("bigint").alias("patients"), total)
    views = [(name, spark.table(ctx.lakehouse.table(name))) for name in (V.DEMOGRAPHICS_VIEW, V.FINANCIALS_VIEW)]
    out = of_gold
    for name, df in [(CONSENT_TABLE, consent), *views]:
        out = out.unionByName(described(name, df))
    return out
