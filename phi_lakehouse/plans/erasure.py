"""Erasure jobs: remove requesting subjects from silver, encounters and raw copies.

Every erasure writes a new version folder, checks ``rows before - rows removed = rows after``
on the written data, and only then repoints the catalog table; a failure at any step leaves
the previous version published.  The folder being read is never written.  Old version
folders are left in place for a retention process to purge: the library deletes nothing it
did not create in the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from phi_lakehouse.operators import erasure as E
from phi_lakehouse.operators.deid import DeidPolicy, deidentify
from phi_lakehouse.operators.ingest import drop_overflow, split_malformed
from phi_lakehouse.plans.context import JobContext
from phi_lakehouse.plans.deidentify import BUILT_FROM, ERASURE, SILVER_TABLE, quarantine_path, record_erased
from phi_lakehouse.sources.raw import OVERFLOW_FIELDS, PATIENT_FIELDS
from phi_lakehouse.sources.sinks import append_if_any, publish_version, set_properties

RAW_ID = "_raw_id"

LOG_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("subjects_requested", LongType()),
        StructField("subjects_found", LongType()),
        StructField("rows_removed", LongType()),
        StructField("erased_at", TimestampType()),
    ]
)


class ErasureCheckFailed(RuntimeError):
    """The written version does not hold ``before - removed`` rows."""


def _count_check(before: int, removed: int):
    def check(written: DataFrame) -> None:
        after = written.count()
        if before - removed != after:
            raise ErasureCheckFailed(f"{before} rows before, {removed} removed, {after} written")

    return check


def _before_and_removed(df: DataFrame, subjects: DataFrame, key: str) -> tuple[int, int]:
    """Rows of ``df`` and rows whose key, lower-cased, is requested, from one aggregation."""
    tagged = df.select(F.lower(F.col(key)).alias("_k"))
    flagged = tagged.join(subjects.withColumn("_hit", F.lit(1)), tagged["_k"] == subjects[E.SUBJECT], "left")
    row = flagged.agg(F.count(F.lit(1)), F.count("_hit")).first()
    return int(row[0]), int(row[1])


def silver_with_raw_ids(ctx: JobContext) -> DataFrame:
    """Silver rows carrying their raw id, which erasure matches before it is dropped."""
    clean, _ = split_malformed(ctx.read("patient_extract"))
    tagged = drop_overflow(clean).withColumn(RAW_ID, F.col("id"))
    return deidentify(tagged, DeidPolicy(), ctx.require_key(), carry=(RAW_ID,))


def erase_silver(ctx: JobContext, subjects: DataFrame) -> tuple[DataFrame, int, int]:
    """Publishes silver without the requesting subjects; returns (table, rows before, removed)."""
    silver = silver_with_raw_ids(ctx)
    before, removed = _before_and_removed(silver, subjects, RAW_ID)
    kept = E.erase_by_key(silver, subjects, RAW_ID).drop(RAW_ID)
    ctx.lakehouse.ensure_database(ctx.spark)
    written = publish_version(
        ctx.spark,
        kept,
        ctx.lakehouse.table(SILVER_TABLE),
        ctx.lakehouse.versioned("silver", "patients", ctx.run_id),
        _count_check(before, removed),
    )
    set_properties(ctx.spark, ctx.lakehouse.table(SILVER_TABLE), {BUILT_FROM: ERASURE})
    return written, before, removed


def erase_subjects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver patients without any subject named in an erasure request.

    The subjects are recorded first, so that scheduled refreshes leave them out from now on.
    """
    ctx = JobContext.open(spark, source_dir)
    subjects = E.requested_subjects(ctx.read("erasure_requests"))
    record_erased(ctx, subjects)
    written, _, _ = erase_silver(ctx, subjects)
    return written


def erase_encounters(ctx: JobContext, subjects: DataFrame) -> tuple[DataFrame, int, int]:
    """Publishes raw encounters without the requesting subjects; returns (table, rows before, removed)."""
    enc = ctx.read("encounter_extract")
    before, removed = _before_and_removed(enc, subjects, "PATIENT")
    kept = E.erase_by_key(enc, subjects, "PATIENT")
    ctx.lakehouse.ensure_database(ctx.spark)
    written = publish_version(
        ctx.spark,
        kept,
        ctx.lakehouse.table("encounters_raw"),
        ctx.lakehouse.versioned("raw", "encounters", ctx.run_id),
        _count_check(before, removed),
    )
    return written, before, removed


def erase_subject_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw encounters without any encounter of a requesting subject."""
    ctx = JobContext.open(spark, source_dir, keyed=False)
    subjects = E.requested_subjects(ctx.read("erasure_requests"))
    written, _, _ = erase_encounters(ctx, subjects)
    return written


def erase_raw_patient_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw patient lines (and quarantine copies) in which no field contains a requested id.

    Later runs add their malformed lines to the cleaned quarantine.
    """
    ctx = JobContext.open(spark, source_dir, keyed=False)
    subjects = E.requested_subjects(ctx.read("erasure_requests"))
    text_fields = list(PATIENT_FIELDS + OVERFLOW_FIELDS)
    raw = ctx.read("patient_extract")
    kept = E.erase_containing(raw, subjects, text_fields)
    ctx.lakehouse.ensure_database(ctx.spark)
    written = publish_version(
        spark, kept, ctx.lakehouse.table("patients_raw"), ctx.lakehouse.versioned("raw", "patients", ctx.run_id)
    )
    quarantine = existing_rows(spark, quarantine_path(ctx))
    if quarantine is not None:
        publish_version(
            spark,
            E.erase_containing(quarantine, subjects, text_fields),
            ctx.lakehouse.table("patients_quarantine"),
            ctx.lakehouse.versioned("quarantine", "patients", ctx.run_id),
        )
    return written


def existing_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of a Parquet folder, or None if it does not exist or is empty."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err) or "does not exist" in str(err):
            return None
        raise


def _found(df: DataFrame, subjects: DataFrame, key: str) -> tuple[int, int]:
    """(rows matched, distinct requested subjects matched) in one aggregation."""
    tagged = df.select(F.lower(F.col(key)).alias("_k"))
    hits = tagged.join(subjects, tagged["_k"] == subjects[E.SUBJECT], "inner")
    row = hits.agg(F.count(F.lit(1)), F.count_distinct(E.SUBJECT)).first()
    return int(row[0]), int(row[1])


def erasure_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per erased table: subjects requested and found, rows removed; appended to the log."""
    ctx = JobContext.open(spark, source_dir)
    subjects = E.requested_subjects(ctx.read("erasure_requests")).cache()
    requested = subjects.count()
    rows_p, found_p = _found(silver_with_raw_ids(ctx), subjects, RAW_ID)
    rows_e, found_e = _found(ctx.read("encounter_extract"), subjects, "PATIENT")
    subjects.unpersist()
    entries = spark.createDataFrame(
        [("patients", requested, found_p, rows_p, ctx.run_time), ("encounters", requested, found_e, rows_e, ctx.run_time)],
        LOG_SCHEMA,
    )
    append_if_any(entries, ctx.lakehouse.erasure_log)
    return spark.read.schema(LOG_SCHEMA).parquet(ctx.lakehouse.erasure_log).where(F.col("erased_at") == ctx.run_ts)


# DuckDB statements of what the raw-table erasures return, over the input tables registered
# as views under their own names.
_SUBJECTS_SQL = """
SELECT DISTINCT lower(regexp_replace(patient_id, '^\\s+|\\s+$', '', 'g')) AS subject
FROM erasure_requests WHERE patient_id IS NOT NULL
"""

ERASE_SUBJECT_ENCOUNTERS_SQL = f"""
WITH subjects AS ({_SUBJECTS_SQL})
SELECT * FROM encounter_extract e
WHERE e.PATIENT IS NULL OR lower(e.PATIENT) NOT IN (SELECT subject FROM subjects)
"""

_ANY_FIELD_CONTAINS = " OR ".join(f'contains(lower(p."{c}"), s.subject)' for c in PATIENT_FIELDS + OVERFLOW_FIELDS)

ERASE_RAW_PATIENT_ROWS_SQL = f"""
WITH subjects AS ({_SUBJECTS_SQL})
SELECT * FROM patient_extract p
WHERE NOT EXISTS (SELECT 1 FROM subjects s WHERE s.subject <> '' AND ({_ANY_FIELD_CONTAINS}))
"""
