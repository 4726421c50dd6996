"""30-day readmission analytics.

``encounter_gaps`` sequences each patient's encounters and flags readmissions;
``readmission_summary`` joins the flags to de-identified patients and counts them per
demographic cohort.

The summary never moves encounter rows to the join: flags are first reduced to one row per
patient (map-side partial aggregation absorbs a hot patient), that small table is tokenized
and joined to silver, and only then grouped by cohort.  A silver line repeated in the table
counts its patient's encounters once per copy, exactly as a row-level join would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phi_lakehouse.functions.parsing import strict_double, strict_utc_timestamp, utc_calendar_days_between
from phi_lakehouse.functions.tokens import keyed_token
from phi_lakehouse.operators.sequence import previous_in_order

COHORT = ("gender", "race", "ethnicity", "state", "birth_year_bucket")
READMISSION_DAYS = 30

GAP_COLUMNS = ("encounter_id", "patient", "start_ts", "stop_ts", "prev_stop", "days_since_last", "is_readmission")


def parse_encounters(enc: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Id, patient and strictly parsed UTC start and stop; unreadable times become NULL.

    ``extra`` names raw columns carried along unchanged.
    """
    return enc.select(
        F.col("Id").alias("encounter_id"),
        F.col("PATIENT").alias("patient"),
        strict_utc_timestamp("START").alias("start_ts"),
        strict_utc_timestamp("STOP").alias("stop_ts"),
        *[F.col(c) for c in extra],
    )


def flag_readmission(days: F.Column, within: int = READMISSION_DAYS) -> F.Column:
    """1 when the gap is at most ``within`` days (overlaps included), else 0; NULL gives 0."""
    return F.when(days <= F.lit(within), F.lit(1)).otherwise(F.lit(0)).cast("int")


def encounter_gaps(
    enc: DataFrame,
    within: int = READMISSION_DAYS,
    skew_safe: bool = True,
    extra: tuple[str, ...] = (),
    tie_break: tuple[str, ...] = (),
) -> DataFrame:
    """Per encounter: the previous encounter's stop, the calendar-day gap and the flag.

    Encounters are ordered within their exact patient value by start (NULLs first), then
    encounter id, then stop (NULLs first).  The gap is the UTC date of the start minus the
    UTC date of the previous stop and may be negative.  Rows without a patient are not
    sequenced.  ``extra`` columns are carried along unchanged; ``tie_break`` columns
    (ascending, NULLs first) order rows that tie on all of the above.
    """
    rows = previous_in_order(
        parse_encounters(enc, extra),
        key="patient",
        order_by=["start_ts", "encounter_id", "stop_ts", *tie_break],
        value="stop_ts",
        out="prev_stop",
        skew_safe=skew_safe,
    )
    days = utc_calendar_days_between("start_ts", "prev_stop")
    return rows.select(
        "encounter_id",
        "patient",
        "start_ts",
        "stop_ts",
        "prev_stop",
        days.alias("days_since_last"),
        flag_readmission(days, within).alias("is_readmission"),
        *extra,
    )


def patient_counts(gaps: DataFrame) -> DataFrame:
    """One row per sequenced patient: encounter rows and readmission flags."""
    return (
        gaps.where(F.col("patient").isNotNull() & (F.col("patient") != F.lit("")))
        .groupBy("patient")
        .agg(F.count(F.lit(1)).alias("encounters"), F.sum("is_readmission").alias("readmissions"))
    )


def readmission_rate(readmissions: F.Column, total: F.Column) -> F.Column:
    """Percentage to 2 places: divide, multiply by 100, round half up."""
    return F.round(F.try_divide(readmissions.cast("double"), total.cast("double")) * F.lit(100.0), 2)


def cohort_summary(per_patient: DataFrame, silver: DataFrame, patient_key: str = "patient_token") -> DataFrame:
    """Joins per-patient counts to silver rows on the patient token and sums per cohort.

    NULL cohort values form groups of their own; text is compared exactly.
    """
    summary = cohort_counts(join_demographics(per_patient, silver, patient_key))
    return summary.select(
        *COHORT,
        "total_encounters",
        "readmissions_30d",
        readmission_rate(F.col("readmissions_30d"), F.col("total_encounters")).alias("readmission_rate"),
    )


def readmission_by_class(enc: DataFrame, silver: DataFrame, key: bytes, within: int = READMISSION_DAYS) -> DataFrame:
    """Readmission counts and rate per encounter class of the (re)admitting encounter.

    Counts only encounters whose patient is a silver patient, once per silver copy, as the
    cohort summary does.  Flags are reduced to (patient, class) rows before the token join.
    """
    gaps = encounter_gaps(enc, within, extra=("ENCOUNTERCLASS",), tie_break=("ENCOUNTERCLASS",))
    per_patient = (
        gaps.where(F.col("patient").isNotNull() & (F.col("patient") != F.lit("")))
        .groupBy("patient", F.col("ENCOUNTERCLASS").alias("encounter_class"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("is_readmission").alias("r"))
        .select(keyed_token("patient", key).alias("patient_token"), "encounter_class", "n", "r")
    )
    joined = per_patient.join(silver.select(F.col("id").alias("patient_token")), "patient_token")
    summary = joined.groupBy("encounter_class").agg(
        F.sum("n").cast("bigint").alias("total_encounters"), F.sum("r").cast("bigint").alias("readmissions_30d")
    )
    return summary.select(
        "encounter_class",
        "total_encounters",
        "readmissions_30d",
        readmission_rate(F.col("readmissions_30d"), F.col("total_encounters")).alias("readmission_rate"),
    )


def claim_cost_by_cohort(enc: DataFrame, silver: DataFrame, key: bytes) -> DataFrame:
    """Claim cost per demographic cohort: encounters, encounters with a readable cost, total
    and mean cost.  Costs are summed per patient before the token join."""
    per_patient = (
        enc.where(F.col("PATIENT").isNotNull() & (F.col("PATIENT") != F.lit("")))
        .select(F.col("PATIENT").alias("patient"), strict_double("TOTAL_CLAIM_COST").alias("cost"))
        .groupBy("patient")
        .agg(F.count(F.lit(1)).alias("n"), F.count("cost").alias("costed"), F.sum("cost").alias("total"))
        .select(keyed_token("patient", key).alias("patient_token"), "n", "costed", "total")
    )
    joined = per_patient.join(silver.select(F.col("id").alias("patient_token"), *COHORT), "patient_token")
    summary = joined.groupBy(*COHORT).agg(
        F.sum("n").cast("bigint").alias("encounters"),
        F.sum("costed").cast("bigint").alias("costed_encounters"),
        F.round(F.sum("total"), 2).alias("total_claim_cost"),
        F.sum("total").alias("_sum"),
    )
    return summary.select(
        *COHORT,
        "encounters",
        "costed_encounters",
        "total_claim_cost",
        F.try_divide(F.col("_sum"), F.col("costed_encounters").cast("double")).alias("mean_claim_cost"),
    )


def readmission_summary(
    enc: DataFrame,
    silver: DataFrame,
    key: bytes | None,
    within: int = READMISSION_DAYS,
    skew_safe: bool = True,
) -> DataFrame:
    """Readmission counts and rate per cohort.

    Encounter patients are tokenized with the same ``key`` as silver ids, so an encounter
    meets a silver row exactly when their raw ids are equal.  With ``key=None`` the raw
    patient value is compared with silver ids as they are, which is how a silver table with
    random ids loses every encounter.
    """
    counts = patient_counts(encounter_gaps(enc, within, skew_safe))
    token = keyed_token("patient", key) if key is not None else F.col("patient")
    per_patient = counts.select(token.alias("patient_token"), "encounters", "readmissions")
    return cohort_summary(per_patient, silver)


def previous_stop(df: DataFrame, key: str = "patient", start: str = "start_ts", stop: str = "stop_ts",
                  tie: str = "encounter_id") -> DataFrame:
    """Adds ``prev_stop``: the stop of the key's preceding row by start (NULLs first) and ``tie``."""
    return previous_in_order(df, key, [start, tie, stop], stop, "prev_stop")


def gap_days(df: DataFrame, start: str = "start_ts", prev: str = "prev_stop") -> DataFrame:
    """Adds ``days_since_last``: UTC calendar days from the previous stop to the start."""
    return df.withColumn("days_since_last", utc_calendar_days_between(start, prev))


def join_demographics(per_patient: DataFrame, silver: DataFrame, patient_key: str = "patient_token") -> DataFrame:
    """Adds the cohort attributes of every silver row of the same patient (inner equi-join)."""
    return per_patient.join(silver.select(F.col("id").alias(patient_key), *COHORT), on=patient_key, how="inner")


def cohort_counts(joined: DataFrame, by: tuple[str, ...] = COHORT) -> DataFrame:
    """Encounters and readmissions per cohort of per-patient counts."""
    return joined.groupBy(*by).agg(
        F.sum("encounters").cast("bigint").alias("total_encounters"),
        F.sum("readmissions").cast("bigint").alias("readmissions_30d"),
    )
