"""Recovered records, rows held back by the gate, rare combinations, traced versions, episodes."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from phi_lakehouse.operators import audit, episodes, quality
from phi_lakehouse.operators.quality import rule_results
from phi_lakehouse.plans import deidentify, erasure, everywhere, repair, retention, views
from phi_lakehouse.plans.context import JobContext
from phi_lakehouse.sources.sinks import table_location

from helpers import data_dir, rows_of
from test_lasting import as_folders


def test_second_records_of_fused_lines_join_silver_once(spark, scratch):
    folder = as_folders(scratch)
    ctx = JobContext.open(spark, folder)
    lines = [tuple(r) for r in ctx.read("patient_extract").collect()]
    uuid = r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\Z"
    expected = [(x[8][-36:], *x[9:]) for x in lines if any(v is not None for v in x[28:]) and re.search(uuid, x[8] or "")]
    before = deidentify.deidentify_patients(spark, folder).count()
    assert rows_of(repair.recover_fused_patients(spark, folder)) == sorted(expected, key=lambda r: tuple((v is None, str(v)) for v in r))
    silver = ctx.lakehouse.table("patients")
    after = spark.table(silver).count()
    assert before < after <= before + len(expected)
    repair.recover_fused_patients(spark, folder)
    assert spark.table(silver).count() == after
    # After an erasure, recovery brings none of the subjects back.
    left = erasure.erase_subjects(spark, folder)
    erased = deidentify.erased_subjects(ctx).select(deidentify.keyed_token("subject", ctx.require_key()).alias("id"))
    repair.recover_fused_patients(spark, folder)
    assert spark.table(silver).count() >= left.count() and spark.table(silver).join(erased, "id").isEmpty()


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_rows_that_break_rules_are_held_back(spark, name):
    folder = data_dir(name)
    ctx = JobContext.open(spark, folder)
    before = table_location(spark, ctx.lakehouse.table("patients"))
    held = repair.hold_back_invalid_patients(spark, folder).collect()
    silver = deidentify.silver_frame(ctx).collect()

    def broken(r):
        yield r["id"] is None, 'IsComplete "id"'
        yield r["birth_year_bucket"] is None, 'IsComplete "birth_year_bucket"'
        yield r["zip"] is not None and not re.fullmatch("[0-9]{1,3}", r["zip"]), 'ColumnValues "zip" matches "[0-9]{1,3}"'
        yield r["gender"] not in (None, "M", "F"), 'ColumnValues "gender" in ["M", "F"]'

    expected = [(*r, [name for bad, name in broken(r) if bad]) for r in silver if any(bad for bad, _ in broken(r))]
    assert expected and sorted(map(tuple, held), key=str) == sorted(expected, key=str)
    df = spark.createDataFrame([(None, "x"), ("1", "M")], "id string, gender string")
    verdicts = df.select(quality.broken_rules(df, quality.gate_checks())).collect()
    assert [len(r[0]) for r in verdicts] == [2, 1]
    if name == "odd":  # its other rows fail the gate as well, so nothing is published
        assert table_location(spark, ctx.lakehouse.table("patients")) == before
    else:
        published = spark.table(ctx.lakehouse.table("patients"))
        assert published.count() == len(silver) - len(held)
        assert rule_results(published, quality.gate_checks()).where("NOT success").isEmpty()


def test_a_release_has_no_rare_combination(spark, scratch):
    folder = as_folders(scratch)
    ctx = JobContext.open(spark, folder)
    columns = ["gender", "race", "ethnicity", "state", "zip", "birth_year_bucket"]
    groups = defaultdict(set)
    for r in deidentify.silver_frame(ctx).collect():
        groups[tuple(r[c] for c in columns)].add(r["id"])
    for k in (2, 5):
        got = {tuple(r)[:-1]: r["patients"] for r in views.reidentification_risk(spark, folder, k).collect()}
        assert got == {g: len(ids) for g, ids in groups.items() if len(ids) < k}
        released = spark.table(ctx.lakehouse.table("patient_demographics"))
        assert {tuple(r[c] for c in columns) for r in released.collect()} == {g for g, ids in groups.items() if len(ids) >= k}


def test_old_versions_with_erased_subjects_are_named(spark, scratch):
    folder = as_folders(scratch)
    ctx = JobContext.open(spark, folder)
    everyone = deidentify.deidentify_patients(spark, folder).count()
    assert retention.trace_erased_subjects(spark, folder).collect() == []
    left = everywhere.erase_everywhere(spark, folder).where("table_name = 'patients'").first()["rows_after"]
    (row,) = retention.trace_erased_subjects(spark, folder).collect()
    assert (row["table_name"], row["version"], row["row_count"]) == ("patients", 0, everyone)
    assert 0 < row["erased_subjects"] <= row["erased_rows"] <= everyone - left
    assert spark.read.parquet(row["location"]).count() == everyone


def test_episodes_of_a_long_stay_and_a_hot_patient(spark):
    day = lambda n: (datetime(2020, 1, 1) + timedelta(days=n)).strftime("%Y-%m-%dT%H:%M:%SZ")
    # Made-up encounters: one stay covers two others, one touches its end, and one comes later.
    spans = [(0, 100), (5, 6), (50, 60), (100, 101), (120, None), (200, 190)]
    rows = [(f"e{i}", day(a), b and day(b), "p") for i, (a, b) in enumerate(spans)] * 2
    rows += [(f"h{i}", day(i), day(i + 1 if i % 50 else i), "hot") for i in range(3000)]
    rows += [("x", "junk", None, "p"), ("y", day(1), None, " "), ("z", day(1), None, None)]
    enc = spark.createDataFrame(rows, "Id string, START string, STOP string, PATIENT string")
    got = episodes.care_episodes(enc).orderBy("patient", "episode_start").collect()
    assert [(r["encounters"], r["days_since_last"], r["is_readmission"]) for r in got if r["patient"] == "p"] == [(4, None, 0), (1, 19, 1), (1, 80, 0)]
    hot = [r["encounters"] for r in got if r["patient"] == "hot"]
    assert sum(hot) == 3000 and hot == [1] + [50] * 59 + [49]


def test_access_counts_ignore_repeated_delivery(spark):
    schema = (
        "object_key string, Records array<struct<eventTime: string, eventSource: string, eventName: string, "
        "requestParameters: struct<bucketName: string, key: string>, userIdentity: struct<arn: string>, errorCode: string, eventID: string>>"
    )
    record = lambda key, event_id, error=None, time="2024-01-01T00:00:00Z": (time, "s3.amazonaws.com", "GetObject", ("b", key), None, error, event_id)
    rows = [
        ("2024/01/15/a.json.gz", [record("raw/x", "1", "AccessDenied"), record("raw/y", None), record("Raw/y", "7"), record(None, "8")]),
        ("2024/01/15/b.json.gz", [record("raw/x", "1", "AccessDenied"), record("raw/y", None, "AccessDenied", "late"), record("rawer/z", "9")]),
    ]
    objects = spark.createDataFrame(rows, schema)
    (row,) = audit.access_by_zone(objects, ("raw", "quarantine")).collect()
    assert tuple(row)[:5] == ("raw", "", "GetObject", 3, 2)
    assert audit.status_by_folder_day(objects).first()["log_files"] == 2
