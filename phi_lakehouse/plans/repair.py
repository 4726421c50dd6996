"""Repairs of silver: records recovered from quarantine, and rows held back by the gate.

Both publish silver as a new version that later readers leave as it is.  A new run of the
de-identification replaces it, after which these jobs can run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phi_lakehouse.functions.tokens import keyed_token
from phi_lakehouse.operators import quality as Q
from phi_lakehouse.operators.deid import DeidPolicy, deidentify
from phi_lakehouse.operators.erasure import erase_by_key
from phi_lakehouse.operators.ingest import recover_fused
from phi_lakehouse.plans.context import JobContext
from phi_lakehouse.plans.deidentify import (
    BUILT_FROM, RECOVERY, RELEASE, SILVER_TABLE, erased_subjects, published_silver, silver_frame,
)
from phi_lakehouse.sources.sinks import set_properties


def recover_fused_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The second records of fused patient lines, which are also added to silver.

    Silver takes the records of patients that it lacks, so a rerun adds nobody twice, and leaves
    out erased subjects.  The lines themselves stay in quarantine.
    """
    ctx = JobContext.open(spark, source_dir)
    found = recover_fused(ctx.read("patient_extract"))
    silver = published_silver(ctx)
    records = deidentify(erase_by_key(found, erased_subjects(ctx), "id"), DeidPolicy(), ctx.require_key())
    missing = records.join(silver.select("id"), "id", "left_anti").select(silver.columns)
    if not missing.isEmpty():
        ctx.publish(silver.unionByName(missing), "silver", SILVER_TABLE)
        set_properties(spark, ctx.lakehouse.table(SILVER_TABLE), {BUILT_FROM: RECOVERY})
    return found


def hold_back_invalid_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver rows that break a rule of the gate, with the names of the rules.

    They are written to the table ``patients_held_back``.  The whole gate then judges the other
    rows, and only if they pass are they published as silver, without erased subjects.
    """
    ctx = JobContext.open(spark, source_dir)
    silver, rules = silver_frame(ctx), Q.gate_checks()
    judged = silver.withColumn("broken_rules", Q.broken_rules(silver, rules))
    held_back = ctx.publish(judged.where(F.size("broken_rules") > 0), "quarantine", "patients_held_back")
    erased = erased_subjects(ctx).select(keyed_token("subject", ctx.require_key()).alias("id"))
    others = judged.where(F.size("broken_rules") == 0).drop("broken_rules").join(erased, "id", "left_anti").select(silver.columns)
    if Q.rule_results(others, rules).where("NOT success").isEmpty():
        ctx.publish(others, "silver", SILVER_TABLE)
        set_properties(spark, ctx.lakehouse.table(SILVER_TABLE), {BUILT_FROM: RELEASE})
    return held_back
