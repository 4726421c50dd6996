"""The census, encounters fit for release, surviving identifiers and tables that no longer fit silver."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from phi_lakehouse.operators import census, leaks, release as released
from phi_lakehouse.operators.leaks import leaked_identifiers
from phi_lakehouse.plans import consent, consistency, deidentify, erasure, readmission, release
from phi_lakehouse.plans.context import JobContext

from helpers import data_dir
from test_lasting import as_folders

ENCOUNTER = "Id string, START string, STOP string, PATIENT string"


def readable(text):
    try:
        return datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ") if re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", text or "") else None
    except ValueError:
        return None


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_released_encounters_keep_gaps_but_no_dates(spark, name):
    folder = data_dir(name)
    ctx = JobContext.open(spark, folder)
    lines = set(map(tuple, ctx.read("encounter_extract").collect()))
    ids = Counter(r[0] for r in lines)
    expected = {r[0]: r for r in lines if (r[3] or "").strip() and readable(r[1]) and ids[r[0]] == 1}
    got = release.release_encounters(spark, folder).collect()
    assert len(got) == len(expected) and {r["encounter_id"] for r in got} == set(expected)
    shifts = defaultdict(set)
    for r in got:
        raw = expected[r["encounter_id"]]
        shifts[raw[3]].add((r["patient"], r["start_ts"] - readable(raw[1])))
        assert (r["stop_ts"] is None) == (readable(raw[2]) is None)
        if r["stop_ts"] is not None:
            assert r["stop_ts"] - r["start_ts"] == readable(raw[2]) - readable(raw[1])
        cost = float(raw[7]) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", raw[7] or "") else None
        assert tuple(r)[4:] == (raw[4], raw[5], raw[6], cost, raw[8])
    assert all(len(of_patient) == 1 for of_patient in shifts.values())
    days = Counter(shift for ((_, shift),) in shifts.values())
    assert all(shift and not shift % timedelta(days=1) and abs(shift) <= timedelta(days=365) for shift in days)
    if len(shifts) >= 1000:
        assert max(days.values()) <= 0.02 * len(shifts)
    held = spark.read.parquet(ctx.lakehouse.path("quarantine", "encounters"))
    assert {tuple(r)[:9] for r in held.collect()} == lines - set(expected.values())


def test_rejected_encounters_have_a_reason(spark):
    start = "2020-01-01T00:00:00Z"
    rows = [("a", start, None, "p"), ("a", start, None, "p"), ("b", start, None, " "), ("c", "junk", None, "p"), ("d", start, None, "p"), ("d", start, start, "p")]
    reasons = released.judged_encounters(spark.createDataFrame(rows, ENCOUNTER)).select("Id", released.REASON).collect()
    assert sorted(map(tuple, reasons), key=str) == [("a", None), ("b", "no_patient"), ("c", "unreadable_start"), ("d", "repeated_id"), ("d", "repeated_id")]


def test_encounters_with_an_id_of_their_own_stay_where_they_are_read(spark):
    enc = spark.range(0, 4000, 1, 4).selectExpr("cast(id as string) as Id", "'2020-01-01T00:00:00Z' as START", "cast(null as string) as STOP", "'p' as PATIENT")
    places = released.judged_encounters(enc).select("Id", F.spark_partition_id()).collect()
    assert sorted((int(i), at) for i, at in places) == [(i, i // 1000) for i in range(4000)]


def test_census_counts_each_patient_once_a_day(spark):
    # Made-up stays: two overlap, one lies within another, one has no stop and one ends before it starts.
    spans = [("p", 0, 3), ("p", 2, 5), ("p", 1, 1), ("q", 3, None), ("q", 8, 7), ("q", 8, 8), ("r", 5, 5)] * 2
    at = lambda n: None if n is None else (datetime(2020, 2, 27) + timedelta(days=n)).strftime("%Y-%m-%dT12:00:00Z")
    enc = spark.createDataFrame([(f"{i}", at(a), at(b), p) for i, (p, a, b) in enumerate(spans)], ENCOUNTER)
    got = {(r["day"] - datetime(2020, 2, 27).date()).days: tuple(r)[1:] for r in census.daily_census(enc).collect()}
    assert got == {0: (1, 1, 0), 1: (1, 1, 1), 2: (1, 1, 0), 3: (2, 1, 2), 4: (1, 0, 0), 5: (2, 1, 2), 8: (1, 1, 1)}
    assert census.daily_census(enc.limit(0)).collect() == []


def test_identifiers_are_found_under_any_name(spark, key):
    # Made-up people; the second shares a last name with the first one's city.
    raw = spark.createDataFrame([("1", "Ann", "Lee"), ("2", "Bo", "York"), ("2", "Bo", "York"), ("3", "", None)], "id string, first string, last string")
    token = deidentify.keyed_token("id", key).alias("id")
    audited = raw.withColumn("nick name", raw["first"]).withColumn("city", raw["last"].substr(1, 0)).select(token, "nick name", "city")
    audited = audited.union(spark.createDataFrame([("1", "Bo", "York")], "id string, a string, b string").select(token, "a", "b"))
    got = leaked_identifiers(audited, raw, key, identifiers=("id", "first", "last")).collect()
    assert sorted(map(tuple, got)) == [("city", "last", 1, 0), ("nick name", "first", 4, 3)]


def test_persons_are_compared_only_where_values_are_shared(spark, key, monkeypatch):
    compared = []
    cells = leaks._cells
    monkeypatch.setattr(leaks, "_cells", lambda df, columns, *names: compared.append((list(columns), *names)) or cells(df, columns, *names))
    # Made-up people.
    raw = spark.createDataFrame([("1", "Ann", "Lee"), ("2", "Bo", "York")], "id string, first string, last string")
    audited = raw.select(deidentify.keyed_token("id", key).alias("id"), raw["first"].alias("nick"), F.lit("Rome").alias("city"))
    found = leaked_identifiers(audited, raw, key, identifiers=("id", "first", "last"))
    assert found.collect() == [("nick", "first", 2, 2)]
    assert [columns for columns, _, *others in compared if others] == [["nick"], ["first"]]
    none = leaked_identifiers(audited.drop("nick"), raw, key, identifiers=("id", "first", "last"))
    assert none.collect() == [] and none.columns == found.columns


def test_an_erasure_from_silver_alone_is_noticed(spark, scratch):
    folder = as_folders(scratch)
    for job in (deidentify.deidentify_patients, consent.consent_dimension, deidentify.deidentified_encounters, readmission.readmission_summary):
        job(spark, folder)
    before = consistency.audit_published_tables(spark, folder).collect()
    assert [r["success"] for r in before] == [True, True, False, True]  # some encounters never had a patient
    assert consistency.find_leaked_identifiers(spark, folder).where("column_name = 'id'").isEmpty()
    everyone = before[0]["element_count"]
    left = erasure.erase_subjects(spark, folder).count()
    after = consistency.audit_published_tables(spark, folder).collect()
    assert [r["success"] for r in after] == [False, True, False, False]
    assert after[0]["unexpected_count"] == everyone - left
