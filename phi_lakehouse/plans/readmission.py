"""Readmission jobs: encounter gaps, the gold cohort summary and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phi_lakehouse.functions.parsing import is_blank
from phi_lakehouse.operators import readmission as R
from phi_lakehouse.operators import episodes
from phi_lakehouse.operators.deid import DeidPolicy, deidentify
from phi_lakehouse.operators.erasure import erase_by_key, requested_subjects
from phi_lakehouse.operators.ingest import drop_overflow, malformed_predicate, split_malformed
from phi_lakehouse.functions.tokens import keyed_token
from phi_lakehouse.plans.context import JobContext
from phi_lakehouse.plans.deidentify import silver_frame

SUMMARY_SCHEMA = (
    "gender string, race string, ethnicity string, state string, birth_year_bucket int, "
    "total_encounters bigint, readmissions_30d bigint, readmission_rate double"
)


GOLD_TABLE = "readmission_summary"


def _publish_gold(ctx: JobContext, summary: DataFrame, table: str = GOLD_TABLE) -> DataFrame:
    """Publishes a new version of the gold table and returns it."""
    return ctx.publish(summary, "gold", table)


def readmission_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold: 30-day readmission counts and rate per demographic cohort."""
    ctx = JobContext.open(spark, source_dir)
    summary = R.readmission_summary(ctx.read("encounter_extract"), silver_frame(ctx), ctx.require_key())
    return _publish_gold(ctx, summary)


def care_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continuous episodes of care per patient, so that overlaps don't pass for readmissions."""
    ctx = JobContext.open(spark, source_dir, keyed=False)
    return ctx.publish(episodes.care_episodes(ctx.read("encounter_extract")), "raw", "care_episodes")


def readmission_by_encounter_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """30-day readmission counts and rate per encounter class, over de-identified patients."""
    ctx = JobContext.open(spark, source_dir)
    return R.readmission_by_class(ctx.read("encounter_extract"), silver_frame(ctx), ctx.require_key())


def claim_cost_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters and claim cost (total, mean) per demographic cohort of de-identified patients."""
    ctx = JobContext.open(spark, source_dir)
    return R.claim_cost_by_cohort(ctx.read("encounter_extract"), silver_frame(ctx), ctx.require_key())


def encounter_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw encounter: previous stop, calendar-day gap and readmission flag."""
    ctx = JobContext.open(spark, source_dir, keyed=False)
    return R.encounter_gaps(ctx.read("encounter_extract"))


def readmission_summary_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold job joining raw encounter patients to random silver ids: always empty.

    Random ids cannot equal raw ids, so no encounter finds its patient; a new, empty gold
    version is still published.  Kept to show why silver uses keyed tokens.
    """
    ctx = JobContext.open(spark, source_dir, keyed=False)
    unlinked = silver_frame(ctx, DeidPolicy(token="random"))
    summary = R.readmission_summary(ctx.read("encounter_extract"), unlinked, key=None)
    return _publish_gold(ctx, summary, "readmission_summary_as_written")


def readmission_summary_after_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold summary with every subject named in an erasure request removed first."""
    ctx = JobContext.open(spark, source_dir)
    subjects = requested_subjects(ctx.read("erasure_requests"))
    clean, _ = split_malformed(ctx.read("patient_extract"))
    kept_patients = erase_by_key(drop_overflow(clean), subjects, "id")
    silver = deidentify(kept_patients, DeidPolicy(), ctx.require_key())
    encounters = erase_by_key(ctx.read("encounter_extract"), subjects, "PATIENT")
    summary = R.readmission_summary(encounters, silver, ctx.require_key())
    return _publish_gold(ctx, summary)


def unmatched_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounter rows that cannot join a de-identified patient, counted by reason.

    Reasons: blank patient, a patient found only on malformed (quarantined) lines, or a
    patient absent from the extract.  Each raw id is classified once (well-formed or only
    malformed), so the per-encounter lookup is a single equi-join on patient.
    """
    ctx = JobContext.open(spark, source_dir, keyed=False)
    raw = ctx.read("patient_extract")
    ids = raw.groupBy(F.col("id").alias("patient")).agg(
        F.bool_or(~malformed_predicate()).alias("has_clean_line")
    )
    # Counting per patient first lets map-side partial aggregation absorb a hot patient.
    per_patient = ctx.read("encounter_extract").groupBy(F.col("PATIENT").alias("patient")).agg(
        F.count(F.lit(1)).alias("n")
    )
    looked_up = per_patient.join(ids, "patient", "left")
    reason = (
        F.when(is_blank("patient"), F.lit("null_patient"))
        .when(F.col("has_clean_line").isNull(), F.lit("unknown_patient"))
        .when(~F.col("has_clean_line"), F.lit("quarantined_patient"))
    )
    return (
        looked_up.select(reason.alias("reason"), "patient", "n")
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.sum("n").cast("bigint").alias("encounters"), F.count("patient").alias("distinct_patients"))
    )


def gap_days_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile of gap days per cohort.

    Gap days are whole numbers in a bounded range, so each cohort's gaps are summarized as a
    histogram (value, count): encounter rows are first reduced to (patient, gap, count),
    joined to silver on the token and summed per (cohort, gap).  A running count over that
    histogram picks the values at ranks ceil(0.5 n) and ceil(0.9 n) exactly.  The histogram
    has at most one row per cohort and distinct gap, however many encounters feed it, so a
    hot patient or cohort never lands whole in one task.
    """
    ctx = JobContext.open(spark, source_dir)
    key = ctx.require_key()
    gaps = R.encounter_gaps(ctx.read("encounter_extract")).where(F.col("days_since_last").isNotNull())
    per_patient = (
        gaps.where(F.col("patient") != F.lit(""))
        .groupBy("patient", "days_since_last")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(keyed_token("patient", key).alias("patient_token"), "days_since_last", "n")
    )
    silver = silver_frame(ctx).select(F.col("id").alias("patient_token"), *R.COHORT)
    histogram = (
        per_patient.join(silver, "patient_token")
        .groupBy(*R.COHORT, "days_since_last")
        .agg(F.sum("n").alias("n"))
    )
    return histogram_quantiles(histogram, list(R.COHORT), "days_since_last", "n")


def ceil_fraction(n: F.Column, numerator: int, denominator: int) -> F.Column:
    """ceil(n * numerator / denominator) in integer arithmetic, free of rounding error."""
    return ((n * F.lit(numerator) + F.lit(denominator - 1)) / F.lit(denominator)).cast("bigint")


def histogram_quantiles(histogram: DataFrame, group: list[str], value: str, weight: str) -> DataFrame:
    """Per group: total weight and the values at ranks ceil(0.5 n) and ceil(0.9 n)."""
    by_group = Window.partitionBy(*group)
    running = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = histogram.select(
        *group,
        value,
        F.sum(weight).over(running).alias("_upto"),
        F.sum(weight).over(by_group).alias("_total"),
    )
    p50_rank = ceil_fraction(F.col("_total"), 1, 2)
    p90_rank = ceil_fraction(F.col("_total"), 9, 10)
    return ranked.groupBy(*group).agg(
        F.first("_total").cast("bigint").alias("gap_rows"),
        F.min(F.when(F.col("_upto") >= p50_rank, F.col(value))).cast("int").alias("p50_days"),
        F.min(F.when(F.col("_upto") >= p90_rank, F.col(value))).cast("int").alias("p90_days"),
    )


__all__ = [
    "SUMMARY_SCHEMA",
    "claim_cost_by_cohort",
    "readmission_by_encounter_class",
    "encounter_gaps",
    "gap_days_quantiles_approx",
    "readmission_summary",
    "readmission_summary_after_erasure",
    "readmission_summary_as_written",
    "unmatched_encounters",
]



# DuckDB statements of what these jobs return, over the input tables registered as views
# under their own names.  Equal keyed tokens mean equal raw ids, so the statements join raw
# ids directly.

_UTC_TS_TEXT = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"
_CLEAN_LINE = " AND ".join(f"col{i} IS NULL" for i in range(28, 36))

ENCOUNTER_GAPS_SQL = f"""
WITH e AS (
  SELECT Id AS encounter_id, PATIENT AS patient,
    CASE WHEN regexp_full_match(START, '{_UTC_TS_TEXT}') THEN try_strptime(START, '%Y-%m-%dT%H:%M:%SZ') END AS start_ts,
    CASE WHEN regexp_full_match(STOP, '{_UTC_TS_TEXT}') THEN try_strptime(STOP, '%Y-%m-%dT%H:%M:%SZ') END AS stop_ts
  FROM encounter_extract
), s AS (
  SELECT *, CASE WHEN patient IS NOT NULL THEN lag(stop_ts) OVER (
      PARTITION BY patient ORDER BY start_ts ASC NULLS FIRST, encounter_id ASC, stop_ts ASC NULLS FIRST) END AS prev_stop
  FROM e
), d AS (
  SELECT *, CAST(date_diff('day', CAST(prev_stop AS DATE), CAST(start_ts AS DATE)) AS INTEGER) AS days_since_last FROM s
)
SELECT encounter_id, patient, start_ts, stop_ts, prev_stop, days_since_last,
  CASE WHEN days_since_last <= 30 THEN 1 ELSE 0 END AS is_readmission
FROM d
"""

SILVER_COHORTS_SQL = f"""
SELECT id, gender, race, ethnicity, state,
  CAST(y - y % 5 AS INTEGER) AS birth_year_bucket
FROM (
  SELECT *, year(CASE WHEN regexp_full_match(birthdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                      THEN try_strptime(birthdate, '%Y-%m-%d') END) AS y
  FROM patient_extract WHERE {_CLEAN_LINE}
)
"""

_SUMMARY_SELECT = """
SELECT gender, race, ethnicity, state, birth_year_bucket,
  CAST(count(*) AS BIGINT) AS total_encounters,
  CAST(sum(is_readmission) AS BIGINT) AS readmissions_30d,
  round(CAST(sum(is_readmission) AS DOUBLE) / count(*) * 100, 2) AS readmission_rate
FROM g JOIN silver ON g.patient = silver.id
WHERE g.patient <> ''
GROUP BY gender, race, ethnicity, state, birth_year_bucket
"""

READMISSION_SUMMARY_SQL = f"""
WITH g AS ({ENCOUNTER_GAPS_SQL}), silver AS ({SILVER_COHORTS_SQL})
{_SUMMARY_SELECT}
"""

READMISSION_SUMMARY_AS_WRITTEN_SQL = f"""
WITH g AS ({ENCOUNTER_GAPS_SQL}), silver AS ({SILVER_COHORTS_SQL})
{_SUMMARY_SELECT}
HAVING false
"""

_SUBJECTS_SQL = """
SELECT DISTINCT lower(regexp_replace(patient_id, '^\\s+|\\s+$', '', 'g')) AS subject
FROM erasure_requests WHERE patient_id IS NOT NULL
"""

READMISSION_SUMMARY_AFTER_ERASURE_SQL = f"""
WITH subjects AS ({_SUBJECTS_SQL}),
kept_encounters AS (
  SELECT * FROM encounter_extract e
  WHERE e.PATIENT IS NULL OR lower(e.PATIENT) NOT IN (SELECT subject FROM subjects)
),
kept_patients AS (
  SELECT * FROM patient_extract p WHERE lower(p.id) NOT IN (SELECT subject FROM subjects)
),
g AS ({ENCOUNTER_GAPS_SQL.replace("FROM encounter_extract", "FROM kept_encounters")}),
silver AS ({SILVER_COHORTS_SQL.replace("FROM patient_extract", "FROM kept_patients")})
{_SUMMARY_SELECT}
"""

UNMATCHED_ENCOUNTERS_SQL = f"""
WITH ids AS (SELECT id, bool_or({_CLEAN_LINE}) AS has_clean_line FROM patient_extract GROUP BY id),
r AS (
  SELECT e.PATIENT AS patient,
    CASE WHEN e.PATIENT IS NULL OR regexp_full_match(e.PATIENT, '\\s*') THEN 'null_patient'
         WHEN ids.id IS NULL THEN 'unknown_patient'
         WHEN NOT ids.has_clean_line THEN 'quarantined_patient' END AS reason
  FROM encounter_extract e LEFT JOIN ids ON e.PATIENT = ids.id
)
SELECT reason, CAST(count(*) AS BIGINT) AS encounters, CAST(count(DISTINCT patient) AS BIGINT) AS distinct_patients
FROM r WHERE reason IS NOT NULL GROUP BY reason
"""

GAP_DAYS_QUANTILES_SQL = f"""
WITH g AS ({ENCOUNTER_GAPS_SQL}), silver AS ({SILVER_COHORTS_SQL}),
j AS (
  SELECT gender, race, ethnicity, state, birth_year_bucket, days_since_last AS d
  FROM g JOIN silver ON g.patient = silver.id
  WHERE g.patient <> '' AND days_since_last IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER w AS rn, count(*) OVER w2 AS n
  FROM j
  WINDOW w AS (PARTITION BY gender, race, ethnicity, state, birth_year_bucket ORDER BY d),
         w2 AS (PARTITION BY gender, race, ethnicity, state, birth_year_bucket)
)
SELECT gender, race, ethnicity, state, birth_year_bucket, CAST(max(n) AS BIGINT) AS gap_rows,
  CAST(max(CASE WHEN rn = (n + 1) // 2 THEN d END) AS INTEGER) AS p50_days,
  CAST(max(CASE WHEN rn = (9 * n + 9) // 10 THEN d END) AS INTEGER) AS p90_days
FROM r GROUP BY gender, race, ethnicity, state, birth_year_bucket
"""

READMISSION_BY_ENCOUNTER_CLASS_SQL = f"""
WITH e AS (
  SELECT Id AS encounter_id, PATIENT AS patient, ENCOUNTERCLASS AS encounter_class,
    CASE WHEN regexp_full_match(START, '{_UTC_TS_TEXT}') THEN try_strptime(START, '%Y-%m-%dT%H:%M:%SZ') END AS start_ts,
    CASE WHEN regexp_full_match(STOP, '{_UTC_TS_TEXT}') THEN try_strptime(STOP, '%Y-%m-%dT%H:%M:%SZ') END AS stop_ts
  FROM encounter_extract WHERE PATIENT IS NOT NULL AND PATIENT <> ''
), s AS (
  SELECT *, lag(stop_ts) OVER (PARTITION BY patient ORDER BY start_ts ASC NULLS FIRST, encounter_id ASC,
                                stop_ts ASC NULLS FIRST, encounter_class ASC NULLS FIRST) AS prev_stop
  FROM e
), f AS (
  SELECT patient, encounter_class,
    CASE WHEN date_diff('day', CAST(prev_stop AS DATE), CAST(start_ts AS DATE)) <= 30 THEN 1 ELSE 0 END AS is_readmission
  FROM s
), silver AS (SELECT id FROM patient_extract WHERE {_CLEAN_LINE})
SELECT encounter_class, CAST(count(*) AS BIGINT) AS total_encounters, CAST(sum(is_readmission) AS BIGINT) AS readmissions_30d,
  round(CAST(sum(is_readmission) AS DOUBLE) / count(*) * 100, 2) AS readmission_rate
FROM f JOIN silver ON f.patient = silver.id
GROUP BY encounter_class
"""

CLAIM_COST_BY_COHORT_SQL = f"""
WITH e AS (
  SELECT PATIENT AS patient,
    CASE WHEN regexp_full_match(TOTAL_CLAIM_COST, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(TOTAL_CLAIM_COST AS DOUBLE) END AS cost
  FROM encounter_extract WHERE PATIENT IS NOT NULL AND PATIENT <> ''
), silver AS ({SILVER_COHORTS_SQL}),
g AS (
  SELECT gender, race, ethnicity, state, birth_year_bucket, CAST(count(*) AS BIGINT) AS encounters,
    CAST(count(cost) AS BIGINT) AS costed_encounters, round(sum(cost), 2) AS total_claim_cost,
    sum(cost) / nullif(count(cost), 0) AS mean_claim_cost
  FROM e JOIN silver ON e.patient = silver.id
  GROUP BY gender, race, ethnicity, state, birth_year_bucket
)
SELECT * FROM g
"""


CARE_EPISODES_SQL = f"""
WITH e AS (
  SELECT DISTINCT Id, PATIENT AS patient, s, CASE WHEN t > s THEN t ELSE s END AS e
  FROM (SELECT Id, PATIENT, CASE WHEN regexp_full_match(START, '{_UTC_TS_TEXT}') THEN try_strptime(START, '%Y-%m-%dT%H:%M:%SZ') END AS s, CASE WHEN regexp_full_match(STOP, '{_UTC_TS_TEXT}') THEN try_strptime(STOP, '%Y-%m-%dT%H:%M:%SZ') END AS t FROM encounter_extract)
  WHERE s IS NOT NULL AND regexp_matches(PATIENT, '[^\\s]')
),
o AS (
  SELECT *, coalesce(s > max(e) OVER (PARTITION BY patient ORDER BY s, e, Id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens FROM e
),
n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY patient ORDER BY s, e, Id) AS episode FROM o),
g AS (
  SELECT patient, min(s) AS episode_start, max(e) AS episode_end, count(DISTINCT Id) AS encounters FROM n GROUP BY patient, episode
),
d AS (SELECT *, episode_start::DATE - (lag(episode_end) OVER (PARTITION BY patient ORDER BY episode_start))::DATE AS days_since_last FROM g)
SELECT patient, episode_start, episode_end, encounters, days_since_last::INT AS days_since_last,
  CASE WHEN days_since_last <= 30 THEN 1 ELSE 0 END AS is_readmission
FROM d
"""
