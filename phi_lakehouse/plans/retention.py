"""Which stored versions still hold erased subjects, for a retention process to purge.

Erasures publish new versions and delete nothing, so older version folders keep the rows that
were removed.  These jobs only read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phi_lakehouse.functions.tokens import keyed_token
from phi_lakehouse.operators.erasure import SUBJECT
from phi_lakehouse.plans.context import JobContext
from phi_lakehouse.plans.deidentify import erased_subjects
from phi_lakehouse.sources.sinks import published_versions

TRACE_SCHEMA = "table_name string, version int, location string, row_count bigint, erased_rows bigint, erased_subjects bigint"


def trace_versions(spark: SparkSession, table: str, folders: list[str], key: str, named: DataFrame) -> DataFrame:
    """Rows and erased rows of every version folder that holds at least one erased row.

    ``named`` has the values that ``key`` takes for erased subjects (``value``) and the subject.
    All folders are read in one pass and only for their keys.
    """
    if not folders:
        return spark.createDataFrame([], TRACE_SCHEMA)
    # A folder's name is the run that wrote it, which no other folder has.
    versions = spark.createDataFrame([(i, path, path.rstrip("/").split("/")[-1]) for i, path in enumerate(folders)], "version int, location string, run string")
    run = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    keys = spark.read.schema(f"`{key}` string").parquet(*folders).select(F.lower(key).alias("value"), run.alias("run"))
    # Counted by key first: one subject may have a large share of all rows.
    counted = keys.groupBy("run", "value").count().join(named, "value", "left")
    found = counted.groupBy("run").agg(
        F.sum("count").alias("row_count"), F.sum(F.when(F.col(SUBJECT).isNotNull(), F.col("count"))).alias("erased_rows"),
        F.count_distinct(SUBJECT).alias("erased_subjects"),
    )
    return found.where("erased_rows > 0").join(F.broadcast(versions), "run").select(
        F.lit(table).alias("table_name"), "version", "location", "row_count", "erased_rows", "erased_subjects"
    )


def trace_lakehouse(ctx: JobContext, subjects: DataFrame) -> DataFrame:
    """Versions of patients and encounters that still hold any of ``subjects`` (normalized ids).

    Versions are counted from 0, oldest first.
    """
    spark, lakehouse = ctx.spark, ctx.lakehouse
    tokens = subjects.select(keyed_token(SUBJECT, ctx.require_key()).alias("value"), SUBJECT)
    raw = subjects.select(F.col(SUBJECT).alias("value"), SUBJECT)
    patients = published_versions(spark, lakehouse.path("silver", "patients__v"))
    encounters = published_versions(spark, lakehouse.path("raw", "encounters__v"))
    return trace_versions(spark, "patients", patients, "id", tokens).union(trace_versions(spark, "encounters", encounters, "PATIENT", raw))


def trace_erased_subjects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions that still hold anyone who was ever erased from this lakehouse."""
    ctx = JobContext.open(spark, source_dir)
    return trace_lakehouse(ctx, erased_subjects(ctx))
