"""Consent dimension jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phi_lakehouse.operators import consent as C
from phi_lakehouse.operators.ingest import drop_overflow, split_malformed
from phi_lakehouse.plans.context import JobContext
from phi_lakehouse.plans.deidentify import silver_frame
from phi_lakehouse.sources.sinks import set_properties

CONSENT_TABLE = "dim_patient_consent"


def _replace_consent(ctx: JobContext, consent: DataFrame) -> DataFrame:
    """Replaces the consent table with a new version and records its table properties."""
    # The rebalance hint lets adaptive execution size output files evenly.
    table = ctx.publish(consent.hint("rebalance"), "silver", CONSENT_TABLE)
    set_properties(ctx.spark, ctx.lakehouse.table(CONSENT_TABLE), C.CONSENT_PROPERTIES)
    return table


def consent_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consent defaults and placeholder erasure flags for every silver row."""
    ctx = JobContext.open(spark, source_dir)
    return _replace_consent(ctx, C.default_consent(silver_frame(ctx), ctx.run_ts))


def consent_from_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consent rows whose erasure flags and dates come from the actual erasure requests."""
    ctx = JobContext.open(spark, source_dir)
    clean, _ = split_malformed(ctx.read("patient_extract"))
    consent = C.consent_from_requests(drop_overflow(clean), ctx.read("erasure_requests"), ctx.require_key(), ctx.run_ts)
    return _replace_consent(ctx, consent)
