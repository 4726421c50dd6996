"""Encounters fit for release: real dates disappear, the time between them stays.

All moments of one patient move by the same whole number of days, which follows from the patient's
id and the tokenization key.  Without the key nobody can tell the shift, also not from the token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phi_lakehouse.functions.parsing import SECONDS_PER_DAY, is_blank, strict_utc_timestamp, whole_match
from phi_lakehouse.functions.tokens import hmac_sha256_hex, keyed_token
from phi_lakehouse.operators.reuse import broadcast_if_small, saved

REASON = "quarantine_reason"
MAX_SHIFT = 365
#: So many hashes of ids, 8 bytes each, may be sent to every task.
_FEW = 4_000_000


def day_shift(patient: str | Column, key: bytes, most: int = MAX_SHIFT) -> Column:
    """A number of days from ``-most`` to ``most`` but not 0, equal for equal patients."""
    col = F.col(patient) if isinstance(patient, str) else patient
    # Tokens show the first 32 hex digits of the keyed digest; the shift comes from the rest.
    digits = F.substring(hmac_sha256_hex(col, key), 33, 15)
    n = F.conv(digits, 16, 10).cast("bigint") % F.lit(2 * most)
    return F.when(n < most, n - most).otherwise(n - most + 1)


def judged_encounters(enc: DataFrame) -> DataFrame:
    """Distinct encounter rows with ``quarantine_reason``: why a row can't be released, or NULL.

    A row needs a patient, a readable start and an id that no different row has.  Only rows whose
    id has a hash that occurs again are compared with others; the rest stay where they are read.
    """
    code = F.xxhash64("Id")
    again = saved(enc.groupBy(code.alias("code")).count().where("count > 1").select("code"))
    again = broadcast_if_small(again, _FEW)
    alone = enc.join(again, code == again["code"], "left_anti")
    rows = enc.join(again, code == again["code"], "left_semi").distinct()
    repeated = rows.groupBy("Id").count().where("count > 1").select(F.col("Id").alias("repeated_id"), F.lit(True).alias("repeated"))
    joined = rows.join(repeated, rows["Id"].eqNullSafe(repeated["repeated_id"]), "left")
    reason = (
        F.when(is_blank("PATIENT"), "no_patient")
        .when(strict_utc_timestamp("START").isNull(), "unreadable_start")
        .when(F.col("repeated"), "repeated_id")
    )
    both = alone.withColumn("repeated", F.lit(False)).union(joined.select(*[rows[c] for c in enc.columns], "repeated"))
    return both.select(*enc.columns, reason.alias(REASON))


def released_encounters(enc: DataFrame, key: bytes) -> DataFrame:
    """Typed encounters with the patient's token and all times moved by the patient's shift."""
    seconds = day_shift("PATIENT", key) * SECONDS_PER_DAY
    moved = lambda c: F.timestamp_seconds(F.unix_seconds(strict_utc_timestamp(c)) + seconds)
    cost = F.when(whole_match("TOTAL_CLAIM_COST", r"-?[0-9]+(\.[0-9]+)?"), F.col("TOTAL_CLAIM_COST").try_cast("double"))
    return enc.select(
        F.col("Id").alias("encounter_id"),
        keyed_token("PATIENT", key).alias("patient"),
        moved("START").alias("start_ts"),
        moved("STOP").alias("stop_ts"),
        F.col("ENCOUNTERCLASS").alias("encounter_class"),
        F.col("CODE").alias("code"),
        F.col("DESCRIPTION").alias("description"),
        cost.alias("total_claim_cost"),
        F.col("REASONCODE").alias("reason_code"),
    )
