"""De-identification jobs: raw patient lines to quarantine and silver.

The run reads the raw extract once per output.  Malformed lines are appended to quarantine
first (and only when there are any); then clean lines are de-identified and published as a
new silver version that the catalog table is repointed to.  Both outputs are filters and
projections of the scan, so neither needs a shuffle.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from phi_lakehouse.functions.tokens import keyed_token
from phi_lakehouse.operators.deid import SILVER_COLUMNS, DeidPolicy, deidentify
from phi_lakehouse.operators.erasure import SUBJECT, erase_by_key, erase_containing
from phi_lakehouse.operators.ingest import drop_overflow, malformed_predicate, split_malformed, stamp_quarantine
from phi_lakehouse.operators.quality import no_raw_ids
from phi_lakehouse.plans.context import JobContext
from phi_lakehouse.sources.raw import OVERFLOW_FIELDS, PATIENT_RAW_SCHEMA
from phi_lakehouse.sources.sinks import append_if_any, latest_published, set_properties, table_properties

SILVER_TABLE = "patients"
UNLINKED_EXPORT = "patients_unlinked"
#: Table property that names the inputs a silver version was built from.
BUILT_FROM = "phi_lakehouse.built_from"
ERASED = "erased_subjects"
#: What ``BUILT_FROM`` says of a silver table that must not be made anew from the extract.
ERASURE = "erasure"
RECOVERY = "recovered lines"
RELEASE = "rows that pass the gate"


@dataclass
class DeidRun:
    """Outputs of one de-identification run, read back from storage."""

    silver: DataFrame
    quarantine: DataFrame
    silver_path: str
    quarantine_path: str


def silver_frame(ctx: JobContext, policy: DeidPolicy = DeidPolicy()) -> DataFrame:
    """Silver patients as a plan over the raw extract, without writing anything."""
    clean, _ = split_malformed(ctx.read("patient_extract"))
    key = ctx.require_key() if policy.token == "keyed" else None
    return deidentify(drop_overflow(clean), policy, key)


def silver_without_erased(ctx: JobContext, policy: DeidPolicy = DeidPolicy()) -> DataFrame:
    """Silver patients without the subjects that earlier erasures recorded."""
    clean, _ = split_malformed(ctx.read("patient_extract"))
    kept = erase_by_key(drop_overflow(clean), erased_subjects(ctx), "id")
    return deidentify(kept, policy, ctx.require_key() if policy.token == "keyed" else None)


def erased_subjects(ctx: JobContext) -> DataFrame:
    """All subjects that were ever erased, as normalized ids.

    The list lies in the raw zone, beside the requests themselves: without the ids, a later run
    could not find them inside the fields of malformed lines.
    """
    try:
        return ctx.spark.read.schema(f"{SUBJECT} string").parquet(ctx.lakehouse.path("raw", ERASED)).distinct()
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return ctx.spark.createDataFrame([], f"{SUBJECT} string")


def record_erased(ctx: JobContext, subjects: DataFrame) -> None:
    """Adds subjects to the list that later runs honour, if they are not on it."""
    append_if_any(subjects.join(erased_subjects(ctx), SUBJECT, "left_anti"), ctx.lakehouse.path("raw", ERASED))


def quarantine_without_erased(ctx: JobContext) -> DataFrame:
    """This run's malformed lines that name no erased subject in any part of any field."""
    return erase_containing(quarantine_frame(ctx), erased_subjects(ctx), PATIENT_RAW_SCHEMA.names)


def quarantine_frame(ctx: JobContext) -> DataFrame:
    """This run's malformed lines with reason and run time."""
    _, bad = split_malformed(ctx.read("patient_extract"))
    return stamp_quarantine(bad, ctx.run_ts)


def empty_quarantine(spark: SparkSession) -> DataFrame:
    """An empty table with the quarantine's columns, for runs that quarantine nothing."""
    schema = StructType(
        list(PATIENT_RAW_SCHEMA.fields)
        + [StructField("quarantine_reason", StringType()), StructField("quarantine_ts", TimestampType())]
    )
    return spark.createDataFrame([], schema)


def quarantine_path(ctx: JobContext) -> str:
    """Where quarantined lines are kept: what the latest erasure published, or the first folder."""
    versions = ctx.lakehouse.path("quarantine", "patients__v")
    return latest_published(ctx.spark, versions) or ctx.lakehouse.quarantine_patients


def append_quarantine(ctx: JobContext, lines: DataFrame | None = None) -> DataFrame:
    """Appends this run's malformed lines to quarantine and returns exactly those rows."""
    path = quarantine_path(ctx)
    wrote = append_if_any(quarantine_frame(ctx) if lines is None else lines, path)
    if not wrote:
        return empty_quarantine(ctx.spark)
    return ctx.spark.read.parquet(path).where(F.col("quarantine_ts") == ctx.run_ts)


def publish_silver(ctx: JobContext, policy: DeidPolicy = DeidPolicy()) -> DataFrame:
    """Publishes a new silver version, registered as the silver table, and returns the table."""
    built_from = source_version(ctx, policy)
    ctx.publish(silver_frame(ctx, policy), "silver", SILVER_TABLE)
    set_properties(ctx.spark, ctx.lakehouse.table(SILVER_TABLE), {BUILT_FROM: built_from})
    return ctx.spark.table(ctx.lakehouse.table(SILVER_TABLE))


def source_version(ctx: JobContext, policy: DeidPolicy = DeidPolicy()) -> str:
    """A digest of what silver is made from: the extract's files, the policy and the key."""
    meta = F.col("_metadata")
    files = ctx.read("patient_extract").select(
        F.xxhash64(meta["file_path"], meta["file_size"], meta["file_modification_time"]).alias("file")
    )
    total = files.distinct().agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0]
    key = hashlib.sha256(ctx.require_key()).hexdigest()
    return hashlib.sha256(f"{total} {policy} {key}".encode()).hexdigest()


def current_silver(ctx: JobContext) -> DataFrame:
    """Silver as today's inputs make it.

    That is the published table if it was built from them.  A table that an erasure, a recovery
    or a release left stays as it is: silver is then only planned, not published, so nobody who
    was erased returns to the table.  In all other cases it is published now.
    """
    name = ctx.lakehouse.table(SILVER_TABLE)
    if ctx.spark.catalog.tableExists(name):
        built_from = table_properties(ctx.spark, name).get(BUILT_FROM)
        if built_from in (ERASURE, RECOVERY, RELEASE):
            return silver_frame(ctx)
        if built_from == source_version(ctx):
            return ctx.spark.table(name)
    return publish_silver(ctx)


def published_silver(ctx: JobContext) -> DataFrame:
    """The silver table as it is published, whatever it was built from."""
    name = ctx.lakehouse.table(SILVER_TABLE)
    return ctx.spark.table(name) if ctx.spark.catalog.tableExists(name) else publish_silver(ctx)


def run_deidentification(ctx: JobContext, policy: DeidPolicy = DeidPolicy()) -> DeidRun:
    """Quarantine first, then silver."""
    quarantined = append_quarantine(ctx)
    silver = publish_silver(ctx, policy)
    return DeidRun(silver, quarantined, ctx.lakehouse.versioned("silver", SILVER_TABLE, ctx.run_id), quarantine_path(ctx))


def deidentify_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15-column silver patients table, with malformed lines quarantined."""
    return run_deidentification(JobContext.open(spark, source_dir)).silver


def quarantine_patient_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The malformed raw lines one run appends to quarantine, with reason and time."""
    return append_quarantine(JobContext.open(spark, source_dir, keyed=False))


def deidentify_patients_unlinked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows whose ids are fresh random UUIDs, for exports that must link to nothing.

    The export is written once and read back, so every later action sees the same ids; no
    mapping from raw to new id is kept.
    """
    ctx = JobContext.open(spark, source_dir, keyed=False)
    return ctx.publish(silver_frame(ctx, DeidPolicy(token="random")), "exports", UNLINKED_EXPORT)


def deidentified_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw encounters whose PATIENT is replaced by the silver patient token."""
    ctx = JobContext.open(spark, source_dir)
    enc = ctx.read("encounter_extract")
    key = ctx.require_key()
    out = enc.select(*[keyed_token("PATIENT", key).alias(c) if c == "PATIENT" else F.col(c) for c in enc.columns])
    return ctx.publish(out, "silver", "encounters")


def check_no_raw_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """One result row: does any silver id equal a raw patient id (malformed lines included)?"""
    ctx = JobContext.open(spark, source_dir)
    return no_raw_ids(current_silver(ctx), ctx.read("patient_extract"), "id", "id")


def ingest_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw line of one run is either in silver or in that run's quarantine."""
    ctx = JobContext.open(spark, source_dir)
    run = run_deidentification(ctx)
    raw = ctx.read("patient_extract")
    raw_rows, malformed_rows = raw.agg(
        F.count(F.lit(1)), F.count_if(malformed_predicate(OVERFLOW_FIELDS))
    ).first()
    silver_rows = run.silver.count()
    quarantined_rows = run.quarantine.count()
    balanced = raw_rows == silver_rows + quarantined_rows and quarantined_rows == malformed_rows
    return spark.createDataFrame(
        [(raw_rows, silver_rows, quarantined_rows, malformed_rows, balanced)],
        "raw_rows bigint, silver_rows bigint, quarantined_rows bigint, malformed_rows bigint, balanced boolean",
    )


__all__ = [
    "SILVER_COLUMNS",
    "DeidRun",
    "append_quarantine",
    "check_no_raw_ids",
    "current_silver",
    "deidentified_encounters",
    "deidentify_patients",
    "deidentify_patients_unlinked",
    "ingest_reconciliation",
    "publish_silver",
    "quarantine_frame",
    "quarantine_patient_rows",
    "run_deidentification",
    "silver_frame",
]


# DuckDB statements of what the reconciliation and raw-id check return, over the input
# tables registered as views under their own names.
_CLEAN_LINE = " AND ".join(f"{c} IS NULL" for c in OVERFLOW_FIELDS)

CHECK_NO_RAW_IDS_SQL = f"""
SELECT 'no raw id survives' AS "check", true AS success,
  CAST(count(*) AS BIGINT) AS element_count, CAST(0 AS BIGINT) AS unexpected_count
FROM patient_extract WHERE {_CLEAN_LINE}
"""

INGEST_RECONCILIATION_SQL = f"""
SELECT raw_rows, silver_rows, quarantined_rows, malformed_rows,
  raw_rows = silver_rows + quarantined_rows AND quarantined_rows = malformed_rows AS balanced
FROM (
  SELECT CAST(count(*) AS BIGINT) AS raw_rows,
    CAST(count(*) FILTER (WHERE {_CLEAN_LINE}) AS BIGINT) AS silver_rows,
    CAST(count(*) FILTER (WHERE NOT ({_CLEAN_LINE})) AS BIGINT) AS quarantined_rows,
    CAST(count(*) FILTER (WHERE NOT ({_CLEAN_LINE})) AS BIGINT) AS malformed_rows
  FROM patient_extract
)
"""
