"""Jobs on encounters for readers outside: the daily census and encounters fit for release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phi_lakehouse.operators.census import daily_census
from phi_lakehouse.operators.release import REASON, judged_encounters, released_encounters
from phi_lakehouse.plans.context import JobContext
from phi_lakehouse.sources.sinks import append_if_any


def inpatient_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients in inpatient care on each day, with admissions and discharges."""
    ctx = JobContext.open(spark, source_dir, keyed=False)
    inpatient = ctx.read("encounter_extract").where(F.col("ENCOUNTERCLASS") == "inpatient")
    return ctx.publish(daily_census(inpatient), "gold", "inpatient_census")


def release_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, tokenized encounters with shifted dates; rejected rows go to quarantine first."""
    ctx = JobContext.open(spark, source_dir)
    judged = judged_encounters(ctx.read("encounter_extract"))
    rejected = judged.where(F.col(REASON).isNotNull()).withColumn("quarantine_ts", ctx.run_ts)
    append_if_any(rejected, ctx.lakehouse.path("quarantine", "encounters"))
    released = released_encounters(judged.where(F.col(REASON).isNull()), ctx.require_key())
    return ctx.publish(released, "silver", "encounters_released")


# DuckDB statement of the census over the input table, registered as a view under its name.
_TIME = "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') THEN try_strptime({0}, '%Y-%m-%dT%H:%M:%SZ') END"

INPATIENT_CENSUS_SQL = f"""
WITH e AS (
  SELECT PATIENT AS patient, {_TIME.format("START")} AS s, {_TIME.format("STOP")} AS t
  FROM encounter_extract WHERE ENCOUNTERCLASS = 'inpatient' AND regexp_matches(PATIENT, '[^\\s]')
),
d AS (SELECT patient, s::DATE AS first_day, (CASE WHEN t > s THEN t ELSE s END)::DATE AS last_day FROM e WHERE s IS NOT NULL),
each AS (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM d)
SELECT day, count(DISTINCT patient) AS patients,
  count(DISTINCT patient) FILTER (WHERE day = first_day) AS admitted,
  count(DISTINCT patient) FILTER (WHERE day = last_day) AS discharged
FROM each GROUP BY day
"""
