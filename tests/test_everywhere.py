"""Erasures that reach every table and last, and rebuilding from what they left."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from phi_lakehouse.operators.erasure import SUBJECT, requested_subjects
from phi_lakehouse.plans import deidentify, erasure, everywhere, quality, readmission, views
from phi_lakehouse.plans.context import JobContext
from phi_lakehouse.sources import sinks
from phi_lakehouse.sources.sinks import table_location

from helpers import data_dir, rows_of
from test_lasting import as_folders

TABLES = ("patients_raw", "encounters_raw", "patients_quarantine", "patients", "dim_patient_consent", "readmission_summary")


def test_readers_leave_the_table_of_an_erasure_alone(spark, scratch):
    folder = as_folders(scratch)
    ctx = JobContext.open(spark, folder)
    left = rows_of(erasure.erase_subjects(spark, folder))
    everyone = deidentify.silver_frame(ctx).count()
    for job in (
        views.demographics_view, views.financials_view, quality.phi_audit_suite, quality.policy_audit_suite,
        quality.silver_gate_suite, quality.validation_report, quality.check_schema_drift, deidentify.check_no_raw_ids,
    ):
        rows = job(spark, folder)
        if job in (views.demographics_view, views.financials_view):
            assert rows.count() == everyone > len(left)
        assert rows_of(spark.table(ctx.lakehouse.table("patients"))) == left, job.__name__
    assert spark.table(ctx.lakehouse.table("vw_patient_demographics")).count() == len(left)


def test_erasure_reaches_every_table_and_lasts(spark, scratch):
    folder = as_folders(scratch)
    ctx = JobContext.open(spark, folder)
    deidentify.quarantine_patient_rows(spark, folder)
    got = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in everywhere.erase_everywhere(spark, folder).collect()}
    assert got["patient_extract"] == (ctx.read("patient_extract").count(), erasure.erase_raw_patient_rows(spark, folder).count())
    assert got["encounter_extract"] == (ctx.read("encounter_extract").count(), erasure.erase_subject_encounters(spark, folder).count())
    assert got["patients"][0] == deidentify.silver_frame(ctx).count() > got["patients"][1]
    assert got["readmission_summary"][0] == readmission.readmission_summary(spark, folder).count()
    # A later run without those requests leaves the same subjects out.
    requests = spark.read.parquet(folder + "/erasure_requests.parquet")
    subjects = [r[0] for r in requested_subjects(requests).where(f"{SUBJECT} <> ''").collect()]
    spark.createDataFrame([], requests.schema).write.parquet(scratch + "/none")
    later = JobContext.read
    JobContext.read = lambda self, name: spark.read.parquet(scratch + "/none") if name == "erasure_requests" else later(self, name)
    try:
        assert {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in everywhere.erase_everywhere(spark, folder).collect()} == got
    finally:
        JobContext.read = later
    kept = spark.table(ctx.lakehouse.table("patients_quarantine"))
    text = "|".join(str(v).lower() for row in kept.collect() for v in row)
    assert kept.count() > got["quarantine"][1] and not [s for s in subjects if s in text]
    assert spark.table(ctx.lakehouse.table("patients")).count() == got["patients"][1]


def test_a_failure_between_two_tables_leaves_all_old_ones(spark, scratch, monkeypatch):
    folder = as_folders(scratch)
    ctx = JobContext.open(spark, folder)
    everywhere.erase_everywhere(spark, folder)
    before = {name: table_location(spark, ctx.lakehouse.table(name)) for name in TABLES}
    register, calls = sinks.register_table, []

    def failing(session, name, *rest):
        calls.append(name)
        if len(calls) == 5:
            raise RuntimeError("no catalog")
        register(session, name, *rest)

    monkeypatch.setattr(sinks, "register_table", failing)
    with pytest.raises(RuntimeError):
        everywhere.erase_everywhere(spark, folder)
    assert {name: table_location(spark, ctx.lakehouse.table(name)) for name in TABLES} == before


def test_a_table_survives_a_failed_change_of_columns(spark, scratch):
    spark.range(3).write.parquet(scratch + "/old")
    spark.range(2).select(F.lit("x").alias("other")).write.parquet(scratch + "/new")
    sinks.register_table(spark, "kept_table", scratch + "/old")
    create = sinks._create_table
    try:
        sinks._create_table = lambda session, name, path, kind: create(session, name, path, kind if path.endswith("old") else "no_such_format")
        with pytest.raises(Exception):
            sinks.register_table(spark, "kept_table", scratch + "/new")
    finally:
        sinks._create_table = create
    assert spark.table("kept_table").count() == 3
    spark.sql("DROP TABLE kept_table")


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_rebuilding_reads_only_what_is_published(spark, scratch, table_format):
    folder = as_folders(scratch)
    ctx = JobContext.open(spark, folder)
    silver = erasure.erase_subjects(spark, folder).cache()
    deidentify.deidentified_encounters(spark, folder)
    where = table_location(spark, ctx.lakehouse.table("patients"))
    got = {r["table_name"]: tuple(r)[1:] for r in everywhere.rebuild_from_silver(spark, folder, table_format).collect()}
    n, ids = silver.count(), silver.select("id").distinct().count()
    gold = readmission.R.readmission_summary(ctx.read("encounter_extract"), silver, ctx.require_key())
    assert got == {
        "dim_patient_consent": (n, ids, None), "vw_patient_demographics": (n, ids, None), "vw_patient_financials": (n, ids, None),
        "readmission_summary": (gold.count(), None, gold.agg(F.sum("total_encounters")).first()[0]),
    }
    assert rows_of(spark.table(ctx.lakehouse.table("readmission_summary"))) == rows_of(gold)
    assert table_location(spark, ctx.lakehouse.table("patients")) == where
