"""Consent and erasure dimension.

Every silver row gets consent defaults.  Erasure flags come either from a placeholder rule
(a seeded hash of the id, so reruns agree and no random generator is involved) or from the
actual erasure requests.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phi_lakehouse.functions.parsing import utc_date
from phi_lakehouse.functions.tokens import keyed_token
from phi_lakehouse.operators.erasure import SUBJECT, normalized_subject

CONSENT_DATE = _dt.date(2023, 1, 1)
PLACEHOLDER_ERASURE_DATE = _dt.date(2024, 6, 1)
PLACEHOLDER_RATE = 0.05

# Table properties of the consent table: format version 2 and a 128 MiB target file size.
CONSENT_PROPERTIES = {"format-version": "2", "write.target-file-size-bytes": "134217728"}

CONSENT_COLUMNS = ("id", "consent_given", "consent_date", "erasure_requested", "erasure_date", "last_updated")


def hashed_share(c: Column, seed: str) -> Column:
    """A number in [0, 1) fixed by ``seed`` and the value: the first 32 bits of md5(seed:value)."""
    digest = F.md5(F.concat(F.lit(seed + ":"), c))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(float(2**32))


def placeholder_erasure(id_col: Column, rate: float = PLACEHOLDER_RATE, seed: str = "consent") -> Column:
    """True for about ``rate`` of ids, the same for equal ids and reruns; NULL ids give false."""
    return F.coalesce(hashed_share(id_col, seed) < F.lit(rate), F.lit(False))


def default_consent(
    silver: DataFrame,
    run_ts: Column,
    rate: float = PLACEHOLDER_RATE,
    seed: str = "consent",
    consent_date: _dt.date = CONSENT_DATE,
    erasure_date: _dt.date = PLACEHOLDER_ERASURE_DATE,
) -> DataFrame:
    """One row per silver row with consent defaults and placeholder erasure flags."""
    flag = placeholder_erasure(F.col("id"), rate, seed)
    return silver.select(
        F.col("id"),
        F.lit(True).alias("consent_given"),
        F.lit(consent_date).alias("consent_date"),
        flag.alias("erasure_requested"),
        F.when(flag, F.lit(erasure_date)).cast("date").alias("erasure_date"),
        run_ts.cast("timestamp").alias("last_updated"),
    )


def earliest_requests(requests: DataFrame) -> DataFrame:
    """Per requested subject, the UTC date of its earliest request."""
    return (
        requests.where(F.col("patient_id").isNotNull())
        .select(normalized_subject("patient_id").alias(SUBJECT), F.col("requested_at"))
        .groupBy(SUBJECT)
        .agg(utc_date(F.min("requested_at")).alias("first_requested"))
    )


def consent_from_requests(clean_raw: DataFrame, requests: DataFrame, key: bytes, run_ts: Column) -> DataFrame:
    """Consent rows whose erasure flags and dates come from the erasure requests.

    The match is on the raw id, lower-cased, before it is replaced by its token.
    """
    firsts = earliest_requests(requests)
    tagged = clean_raw.select("id", F.lower(F.col("id")).alias("_subject"))
    joined = tagged.join(firsts, tagged["_subject"] == firsts[SUBJECT], "left")
    requested = F.col("first_requested").isNotNull()
    return joined.select(
        keyed_token("id", key).alias("id"),
        F.lit(True).alias("consent_given"),
        F.lit(CONSENT_DATE).alias("consent_date"),
        requested.alias("erasure_requested"),
        F.col("first_requested").alias("erasure_date"),
        run_ts.cast("timestamp").alias("last_updated"),
    )


def flag_erasure(
    df: DataFrame,
    rate: float = PLACEHOLDER_RATE,
    date: _dt.date = PLACEHOLDER_ERASURE_DATE,
    seed: str = "consent",
    id_column: str = "id",
) -> DataFrame:
    """Adds placeholder ``erasure_requested`` (about ``rate`` of ids, fixed by ``seed``) and
    ``erasure_date`` (``date`` where flagged)."""
    flag = placeholder_erasure(F.col(id_column), rate, seed)
    return df.withColumns({"erasure_requested": flag, "erasure_date": F.when(flag, F.lit(date)).cast("date")})
