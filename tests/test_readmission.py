"""Encounter sequencing, readmission flags and cohort summaries."""

from __future__ import annotations

import random

from phi_lakehouse.operators import readmission as R
from phi_lakehouse.operators.sequence import previous_in_order, rank_within

ENCOUNTER_SCHEMA = (
    "Id string, START string, STOP string, PATIENT string, ENCOUNTERCLASS string, CODE string, "
    "DESCRIPTION string, TOTAL_CLAIM_COST string, REASONCODE string"
)

# Made-up encounters covering the readmission edge cases.
EDGE_ENCOUNTERS = [
    ("e1", "2020-01-01T08:00:00Z", "2020-01-01T09:00:00Z", "A"),
    ("e2", "2020-01-31T23:00:00Z", "2020-02-02T10:00:00Z", "A"),
    ("e3", "2020-03-04T00:30:00Z", "2020-03-20T00:00:00Z", "A"),
    ("e4", "2020-03-10T00:00:00Z", None, "A"),
    ("e5", "2020-03-11T00:00:00Z", "2020-03-11T01:00:00Z", "A"),
    ("e6", "junk", "2020-05-01T00:00:00Z", "B"),
    ("e7", "2020-05-01T12:00:00Z", "2020-05-01T13:00:00Z", "B"),
    ("e8", "2020-06-01T00:00:00Z", "2020-06-01T01:00:00Z", "C"),
    ("e9", "2020-06-01T00:00:00Z", "2020-06-01T01:00:00Z", None),
]
EXPECTED = {  # encounter id -> (days since last, flag)
    "e1": (None, 0), "e2": (30, 1), "e3": (31, 0), "e4": (-10, 1), "e5": (None, 0),
    "e6": (None, 0), "e7": (0, 1), "e8": (None, 0), "e9": (None, 0),
}


def encounters(spark, rows):
    return spark.createDataFrame([(i, s, e, p, "inpatient", "1", "d", "1.00", None) for i, s, e, p in rows], ENCOUNTER_SCHEMA)


def test_edge_cases_of_gaps_and_flags(spark):
    for safe in (True, False):
        got = {r["encounter_id"]: (r["days_since_last"], r["is_readmission"]) for r in R.encounter_gaps(encounters(spark, EDGE_ENCOUNTERS), skew_safe=safe).collect()}
        assert got == EXPECTED


def test_cohort_summary_with_repeated_silver_rows(spark, key):
    from phi_lakehouse.functions.tokens import keyed_token

    enc = encounters(spark, EDGE_ENCOUNTERS)
    silver = spark.createDataFrame(
        [("A", "F", "white", "nonhispanic", "X", 1960), ("B", "M", "asian", "hispanic", "X", 1970), ("B", "M", "asian", "hispanic", "X", 1970)],
        "raw string, gender string, race string, ethnicity string, state string, birth_year_bucket int",
    ).select(keyed_token("raw", key).alias("id"), "gender", "race", "ethnicity", "state", "birth_year_bucket")
    got = {(r["gender"], r["total_encounters"], r["readmissions_30d"], r["readmission_rate"]) for r in R.readmission_summary(enc, silver, key).collect()}
    assert got == {("F", 5, 2, 40.0), ("M", 4, 2, 50.0)}


def brute_force_previous(rows):
    """Reference lag by sorting each key's rows in Python."""
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    out = {}

    def nulls_first(v):
        return (v is not None, v)

    for k, items in by_key.items():
        items.sort(key=lambda r: (nulls_first(r[1]), r[2], nulls_first(r[3])))
        for i, r in enumerate(items):
            out[r[2]] = None if k is None else (items[i - 1][3] if i else None)
    return out


def test_skew_safe_lag_matches_brute_force_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        k = "hot" if rng.random() < 0.4 else (None if rng.random() < 0.02 else f"k{rng.randrange(60)}")
        start = None if rng.random() < 0.05 else rng.randrange(50)
        stop = None if rng.random() < 0.1 else rng.randrange(100)
        rows.append((k, start, f"id{i:05d}", stop))
    df = spark.createDataFrame(rows, "k string, s int, i string, v int")
    got = {r["i"]: r["p"] for r in previous_in_order(df, "k", ["s", "i", "v"], "v", "p", partitions=13).collect()}
    assert got == brute_force_previous(rows)


def test_rank_within_matches_sorting(spark):
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.5 else f"c{rng.randrange(5)}", rng.random()) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = sorted((r["k"], r["rank"], r["v"]) for r in rank_within(df, "k", "v", partitions=11).collect())
    expected = []
    for k in {r[0] for r in rows}:
        for i, v in enumerate(sorted(v for kk, v in rows if kk == k), start=1):
            expected.append((k, i, v))
    assert got == sorted(expected)


def test_late_lines_take_their_place(spark):
    base = [("a1", "2021-01-01T00:00:00Z", "2021-01-02T00:00:00Z", "P"), ("a3", "2021-03-01T00:00:00Z", "2021-03-02T00:00:00Z", "P")]
    late = [("a2", "2021-02-20T00:00:00Z", "2021-02-21T00:00:00Z", "P")]
    got = {r["encounter_id"]: r["days_since_last"] for r in R.encounter_gaps(encounters(spark, base + late)).collect()}
    assert got == {"a1": None, "a2": 49, "a3": 8}


def test_plan_has_no_python_and_prunes_the_scan(spark):
    from phi_lakehouse.sources.raw import read_encounter_extract
    from helpers import data_dir

    enc = read_encounter_extract(spark, data_dir("sf0.01") + "/encounter_extract.parquet")
    plan = R.encounter_gaps(enc)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<Id:string,START:string,STOP:string,PATIENT:string>" in plan


def test_a_hot_key_and_its_copies_are_spread_over_bounded_segments(spark):
    from phi_lakehouse.operators.sequence import segment_sizes

    # A third of all rows belong to one key, and half of those are identical copies.
    rows = [("hot", 1, "same", 5)] * 2000 + [("hot", i % 97, f"h{i}", i) for i in range(2000)]
    rows += [(f"k{i % 500}", i % 13, f"r{i}", i) for i in range(8000)]
    df = spark.createDataFrame(rows, "k string, s int, i string, v int")
    sizes = segment_sizes(df, "k", ["s", "i", "v"], partitions=16).collect()
    per_segment = {}
    for r in sizes:
        per_segment[r["segment"]] = per_segment.get(r["segment"], 0) + r["rows"]
    hot_segments = [r for r in sizes if r["k"] == "hot"]
    assert len(hot_segments) >= 4
    assert max(per_segment.values()) <= 3 * len(rows) / 16
    got = {r["i"]: r["p"] for r in previous_in_order(df, "k", ["s", "i", "v"], "v", "p", partitions=16).collect() if r["i"] != "same"}
    expected = {k: v for k, v in brute_force_previous(rows).items() if k != "same"}
    assert got == expected
