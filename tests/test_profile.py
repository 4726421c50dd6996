"""Profiles: exact statistics against brute force, approximations within their bounds."""

from __future__ import annotations

import math

import pandas as pd

from phi_lakehouse.operators import profile as P
from phi_lakehouse.plans import profiling as jobs

from helpers import data_dir


def test_histogram_puts_everything_in_bin_one_for_a_constant_column(spark):
    df = spark.createDataFrame([("5",), ("5",), ("x",), (None,)], "fips string")
    rows = P.histogram(df, ["fips"]).collect()
    assert [(r["bin"], r["bin_count"]) for r in rows] == [(1, 2)] + [(b, 0) for b in range(2, 11)]


def test_histogram_last_bin_holds_the_maximum(spark):
    df = spark.createDataFrame([(str(v),) for v in [0, 1, 9.99, 10]], "lat string")
    counts = {r["bin"]: r["bin_count"] for r in P.histogram(df, ["lat"]).collect()}
    assert counts[1] == 1 and counts[2] == 1 and counts[10] == 2


def test_exact_quartiles_interpolate(spark):
    df = spark.createDataFrame([(v,) for v in ["4", "1", "3", "2", "bad", None]], "income string")
    row = P.numeric_profile(df, ["income"]).first()
    assert (row["valid_count"], row["invalid_count"]) == (4, 1)
    assert (row["p25"], row["p50"], row["p75"]) == (1.75, 2.5, 3.25)
    assert math.isclose(row["stddev"], pd.Series([1, 2, 3, 4]).std())


def test_top_values_break_ties_by_byte_order(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "b", "a", "é", "é", "c", None]], "race string")
    rows = [(r["value_rank"], r["value"], r["value_count"]) for r in P.top_values(df, 2).collect()]
    assert rows == [(1, "a", 2), (2, "b", 2)]


def test_approximate_profiles_stay_within_their_bounds(spark):
    source = data_dir("sf0.01")
    exact = {(r["table_name"], r["column_name"]): r for r in jobs.profile_columns(spark, source).collect()}
    for r in jobs.profile_columns_approx(spark, source).collect():
        e = exact[(r["table_name"], r["column_name"])]
        assert r["missing_count"] == e["missing_count"]
        assert abs(r["distinct_count"] - e["distinct_count"]) <= 0.05 * e["distinct_count"]
    raw = spark.read.parquet(source + "/patient_extract.parquet").toPandas()
    for r in jobs.profile_numeric_approx(spark, source).collect():
        values = pd.to_numeric(raw[r["column_name"]], errors="coerce").dropna().sort_values().tolist()
        n = len(values)
        for p, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_identifier_discovery_flags_person_columns(spark):
    flags = {r["column_name"]: r["flagged"] for r in jobs.discover_identifiers(spark, data_dir("sf0.01")).collect()}
    for c in ("id", "ssn", "drivers", "passport", "first", "last", "maiden", "address"):
        assert flags[c] is True, c
    for c in ("gender", "ethnicity", "marital", "state"):
        assert flags[c] is False, c


def test_table_profile_counts_repeated_rows(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", "x")], "k string, v string")
    row = P.table_profile(df, "t").first()
    assert (row["row_count"], row["distinct_rows"], row["duplicate_rows"], row["column_count"]) == (3, 2, 1, 2)


def test_exact_quartiles_with_a_hot_value_match_numpy(spark):
    import random

    import numpy as np

    rng = random.Random(11)
    values = [25005.0] * 700 + [round(rng.uniform(0, 50000), 2) for _ in range(1400)]
    df = spark.createDataFrame([(repr(v),) for v in values], "fips string")
    row = P.numeric_profile(df, ["fips"]).first()
    expected = np.percentile(np.array(values), [25, 50, 75])
    assert [round(row[c], 6) for c in ("p25", "p50", "p75")] == [round(x, 6) for x in expected]
