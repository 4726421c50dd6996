"""Audits of what is published: tables that no longer fit silver, and identifiers that survived.

Both read the published tables by name and change none of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phi_lakehouse.operators import readmission as R
from phi_lakehouse.operators.ingest import drop_overflow, split_malformed
from phi_lakehouse.operators.leaks import leaked_identifiers
from phi_lakehouse.plans.consent import CONSENT_TABLE
from phi_lakehouse.plans.context import JobContext
from phi_lakehouse.plans.deidentify import SILVER_TABLE
from phi_lakehouse.plans.everywhere import ENCOUNTERS_TABLE
from phi_lakehouse.plans.readmission import GOLD_TABLE
from phi_lakehouse.sources.raw import scan_table


def without_partner(rows: DataFrame, column: str, others: DataFrame, other_column: str) -> DataFrame:
    """Rows with a value in ``column``, and how many of them ``others`` lacks the value of.

    Rows are counted per value before the join, so a frequent value does not weigh on one task.
    """
    counted = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).count()
    known = others.select(F.col(other_column).alias("value"), F.lit(True).alias("known")).distinct()
    lacking = F.sum(F.when(F.col("known").isNull(), F.col("count")))
    return counted.join(known, "value", "left").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("element_count"), F.coalesce(lacking, F.lit(0)).alias("unexpected_count")
    )


def differing_cohorts(published: DataFrame, expected: DataFrame) -> DataFrame:
    """Cohorts of either summary, and how many of them only one has or both count differently."""
    figures = F.struct("total_encounters", "readmissions_30d").alias("figures")
    both = published.select(*R.COHORT, figures, F.lit(1).alias("side")).union(expected.select(*R.COHORT, figures, F.lit(2)))
    cohorts = both.groupBy(*R.COHORT).agg(
        ((F.min("side") == F.max("side")) | (F.min("figures") != F.max("figures"))).alias("differs")
    )
    return cohorts.agg(F.count("*").alias("element_count"), F.count_if("differs").alias("unexpected_count"))


def audit_published_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether consent, encounters and gold still fit the published silver table.

    An erasure from silver alone leaves rows of erased patients in the other tables; a failed
    check names a table that must be rebuilt.  One row per check.
    """
    ctx = JobContext.open(spark, source_dir, keyed=False)
    read = lambda name: scan_table(spark, ctx.lakehouse.table(name))
    silver, consent, encounters = read(SILVER_TABLE), read(CONSENT_TABLE), read(ENCOUNTERS_TABLE)
    checks = {
        "consent has patient": without_partner(consent, "id", silver, "id"),
        "patient has consent": without_partner(silver, "id", consent, "id"),
        "encounter has patient": without_partner(encounters, "PATIENT", silver, "id"),
        # Encounters hold tokens already, so they meet silver ids as they are.
        "gold is current": differing_cohorts(read(GOLD_TABLE), R.readmission_summary(encounters, silver, None)),
    }
    results = [
        counts.select(
            F.lit(seq).alias("seq"), F.lit(name).alias("check"), (F.col("unexpected_count") == 0).alias("success"), "element_count", "unexpected_count"
        )
        for seq, (name, counts) in enumerate(checks.items(), 1)
    ]
    first, *rest = results
    for result in rest:
        first = first.union(result)
    return first


def identifiers_in(ctx: JobContext, audited: DataFrame) -> DataFrame:
    """Text columns of a de-identified table that share values with the raw identifiers."""
    clean, _ = split_malformed(ctx.read("patient_extract"))
    return leaked_identifiers(audited, drop_overflow(clean), ctx.require_key())


def find_leaked_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identifiers that survive in the published silver table, under whatever column name.

    The findings are published as the table ``leaked_identifiers``.
    """
    ctx = JobContext.open(spark, source_dir)
    found = identifiers_in(ctx, scan_table(spark, ctx.lakehouse.table(SILVER_TABLE)))
    return ctx.publish(found, "logs", "leaked_identifiers")
