"""Strict parsing and token expressions."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

from pyspark.sql import functions as F

from phi_lakehouse.functions.parsing import (
    strict_bigint,
    strict_date,
    strict_double,
    strict_utc_timestamp,
    utc_calendar_days_between,
)
from phi_lakehouse.functions.tokens import hmac_sha256_hex, keyed_token, random_token


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_strict_bigint_accepts_only_sign_and_digits(spark):
    values = ["12", "-7", "007", " 12", "+12", "12.5", "1e3", "", None, "99999999999999999999"]
    got = [r[0] for r in one_column(spark, values).select(strict_bigint("v")).collect()]
    assert got == [12, -7, 7, None, None, None, None, None, None, None]


def test_strict_double_accepts_decimal_numbers(spark):
    values = ["41009.33", "abc", "-1.5", ".5", "1e3", "NaN", "Infinity", "1d", " 2", None]
    got = [r[0] for r in one_column(spark, values).select(strict_double("v")).collect()]
    assert got == [41009.33, None, -1.5, 0.5, 1000.0, None, None, None, None, None]


def test_strict_date_rejects_impossible_and_loose_dates(spark):
    values = ["2020-02-29", "2019-02-29", "1962-5-1", " 1962-05-01", "1962-05-01T00:00:00", None]
    got = [r[0] for r in one_column(spark, values).select(strict_date("v")).collect()]
    assert got == [dt.date(2020, 2, 29), None, None, None, None, None]


def test_strict_timestamp_is_utc_and_strict(spark):
    values = ["2020-01-31T23:00:00Z", "2019-02-30T10:00:00Z", "03/04/2019 10:00", "junk", "", "N/A",
              "2020-01-31T23:00:00Z\n", None]
    df = one_column(spark, values).select(F.unix_seconds(strict_utc_timestamp("v")).alias("s"))
    got = [r[0] for r in df.collect()]
    expected_first = int(dt.datetime(2020, 1, 31, 23, tzinfo=dt.timezone.utc).timestamp())
    assert got == [expected_first, None, None, None, None, None, None, None]


def test_calendar_days_ignore_clock_time(spark):
    df = spark.createDataFrame(
        [("2020-01-31T23:00:00Z", "2020-01-01T09:00:00Z"), ("2020-03-04T00:30:00Z", "2020-02-02T10:00:00Z")],
        "a string, b string",
    )
    got = [r[0] for r in df.select(utc_calendar_days_between(strict_utc_timestamp("a"), strict_utc_timestamp("b"))).collect()]
    assert got == [30, 31]


def test_hmac_matches_the_standard_library(spark, key):
    values = ["3cc617f9-8c0c-13a2-53ec-954a79526c33", "", "Ünïcode"]
    got = [r[0] for r in one_column(spark, values).select(hmac_sha256_hex(F.col("v"), key)).collect()]
    assert got == [hmac.new(key, v.encode("utf-8"), hashlib.sha256).hexdigest() for v in values]


def test_keyed_tokens_are_stable_uuid_shaped_and_keep_nulls(spark, key):
    values = ["a", "a", "b", None, ""]
    got = [r[0] for r in one_column(spark, values).select(keyed_token("v", key)).collect()]
    assert got[0] == got[1] and got[0] != got[2] and got[3] is None
    pattern = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
    import re

    assert all(re.match(pattern, t) for t in (got[0], got[2], got[4]))
    other = [r[0] for r in one_column(spark, ["a"]).select(keyed_token("v", b"another key")).collect()]
    assert other[0] != got[0]


def test_tokens_do_not_depend_on_partitioning(spark, key):
    df = spark.range(2000).select(F.col("id").cast("string").alias("v"))
    a = {r[0]: r[1] for r in df.repartition(7).select("v", keyed_token("v", key)).collect()}
    b = {r[0]: r[1] for r in df.coalesce(1).select("v", keyed_token("v", key)).collect()}
    assert a == b


def test_random_tokens_are_distinct(spark):
    got = [r[0] for r in spark.range(500).select(random_token()).collect()]
    assert len(set(got)) == 500 and all(t == t.lower() for t in got)


def test_hmac_with_a_key_longer_than_a_block(spark):
    long_key = bytes(range(100))  # made up for the test
    values = ["a", "patient-1"]
    got = [r[0] for r in one_column(spark, values).select(hmac_sha256_hex(F.col("v"), long_key)).collect()]
    assert got == [hmac.new(long_key, v.encode("utf-8"), hashlib.sha256).hexdigest() for v in values]


def test_a_half_created_key_folder_gets_a_key(spark, scratch):
    import os

    from phi_lakehouse.functions.tokens import load_or_create_key

    os.makedirs(scratch + "/token_key/_temporary")
    key = load_or_create_key(spark, scratch + "/token_key", patience=0)
    assert len(key) == 32 and load_or_create_key(spark, scratch + "/token_key") == key
