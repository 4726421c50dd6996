"""Erasure: normalization, anti-joins, substring matches and safe publishing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from phi_lakehouse.operators.erasure import erase_by_key, erase_containing, requested_subjects
from phi_lakehouse.plans import erasure as jobs
from phi_lakehouse.sources.sinks import publish_version

from helpers import data_dir

REQUESTS = "request_id bigint, patient_id string, requested_at timestamp, channel string, note string"


def requests(spark, ids):
    return spark.createDataFrame([(i, p, None, "web", None) for i, p in enumerate(ids)], REQUESTS)


def test_subjects_are_trimmed_lower_cased_and_distinct(spark):
    subjects = requested_subjects(requests(spark, ["  ABC-1 ", "abc-1", None, "x\t"]))
    assert sorted(r[0] for r in subjects.collect()) == ["abc-1", "x"]


def test_erase_by_key_keeps_null_keys_and_is_idempotent(spark):
    df = spark.createDataFrame([("abc-1",), ("ABC-1",), (None,), ("zzz",), ("zzz",)], "k string")
    subjects = requested_subjects(requests(spark, ["Abc-1", "unknown"]))
    once = erase_by_key(df, subjects, "k")
    assert sorted((r[0] is None, r[0]) for r in once.collect()) == [(False, "zzz"), (False, "zzz"), (True, None)]
    assert sorted(map(tuple, erase_by_key(once, subjects, "k").collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_erase_containing_matches_brute_force(spark):
    # Made-up lines; one hides a requested id inside another field, as a fused line does.
    lines = [("p1", "x"), ("p2", "NAMEp9"), ("P3", None), ("q", "zz"), (None, None)]
    df = spark.createDataFrame(lines, "a string, b string")
    wanted = ["p9", " p3 ", "absent"]
    kept = {tuple(r) for r in erase_containing(df, requested_subjects(requests(spark, wanted))).collect()}
    subjects = [w.strip().lower() for w in wanted]
    brute = {l for l in lines if not any(s in (v or "").lower() for v in l for s in subjects)}
    assert kept == brute


def test_publish_version_keeps_the_old_table_when_the_check_fails(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS erasure_test")
    name = "erasure_test.t"
    publish_version(spark, spark.range(5), name, scratch + "/v1")

    def failing(_):
        raise RuntimeError("count mismatch")

    with pytest.raises(RuntimeError):
        publish_version(spark, spark.range(3), name, scratch + "/v2", failing)
    assert spark.table(name).count() == 5
    with pytest.raises(ValueError):
        publish_version(spark, spark.range(3), name, scratch + "/v1")
    assert spark.table(name).count() == 5


def test_erase_subjects_removes_every_requested_subject(spark):
    source = data_dir("sf0.01")
    kept = jobs.erase_subjects(spark, source)
    from phi_lakehouse.plans.deidentify import deidentify_patients

    silver = deidentify_patients(spark, source)
    assert kept.exceptAll(silver).isEmpty()
    raw = spark.read.parquet(source + "/patient_extract.parquet")
    subjects = requested_subjects(spark.read.parquet(source + "/erasure_requests.parquet"))
    matched_raw = raw.join(subjects, F.lower(raw["id"]) == subjects["subject"], "left_semi")
    assert matched_raw.count() > 0
    again = jobs.erase_subjects(spark, source)
    assert again.count() == kept.count()


def test_erasure_log_counts_agree_with_the_erasures(spark):
    source = data_dir("sf0.01")
    log = {r["table_name"]: r for r in jobs.erasure_log(spark, source).collect()}
    enc = spark.read.parquet(source + "/encounter_extract.parquet")
    kept = jobs.erase_subject_encounters(spark, source)
    assert log["encounters"]["rows_removed"] == enc.count() - kept.count()
    assert log["patients"]["subjects_requested"] == log["encounters"]["subjects_requested"]
    assert log["patients"]["subjects_found"] <= log["patients"]["subjects_requested"]


def test_erase_containing_scans_as_often_for_many_lengths_as_for_one(spark, scratch):
    # Made-up ids of many lengths, hidden in longer texts.
    ids = ["7", "ab", "q-3", "subject-12", "0123456789abcdef-0123456789abcdef-xyz"]
    texts = ["x" + i.upper() + "y" for i in ids] + ["0123456789abcdef-0123456789abcdef-xy", "other", "", None]
    spark.createDataFrame([(t, "r") for t in texts * 3], "a string, b string").repartition(5).write.parquet(scratch + "/lines")
    df = spark.read.parquet(scratch + "/lines").repartition(7)

    def scans(wanted):
        plan = erase_containing(df, requested_subjects(requests(spark, wanted)))
        return plan, plan._jdf.queryExecution().optimizedPlan().toString().count("Relation [")

    for wanted in (ids[-1:], ids[3:], ids):
        kept, n = scans(wanted)
        brute = [t for t in texts * 3 if not any(w in (t or "").lower() for w in wanted)]
        assert sorted(map(str, brute)) == sorted(str(r[0]) for r in kept.collect())
        assert n == 2


def test_later_runs_add_to_the_cleaned_quarantine(spark):
    from phi_lakehouse.plans.context import JobContext
    from phi_lakehouse.plans.deidentify import quarantine_path, quarantine_patient_rows

    source = data_dir("sf0.01")
    bad = quarantine_patient_rows(spark, source).count()
    jobs.erase_raw_patient_rows(spark, source)
    cleaned = quarantine_path(JobContext.open(spark, source))
    left = spark.read.parquet(cleaned)
    subjects = requested_subjects(spark.read.parquet(source + "/erasure_requests.parquet"))
    before = left.count()
    assert erase_containing(left, subjects, left.columns[:-2]).count() == before
    assert quarantine_patient_rows(spark, source).count() == bad
    assert spark.read.parquet(cleaned).count() == before + bad
