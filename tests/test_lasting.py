"""What must hold across runs: erasures, audits of what is published, stream restarts."""

from __future__ import annotations

import datetime
import gzip
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from phi_lakehouse.functions.tokens import keyed_token
from phi_lakehouse.operators import readmission as R
from phi_lakehouse.operators.erasure import SUBJECT, requested_subjects
from phi_lakehouse.plans import deidentify, erasure, quality, refresh, views
from phi_lakehouse.plans.context import JobContext
from phi_lakehouse.sources.sinks import table_location
from phi_lakehouse.sources.trail import read_log_folder
from phi_lakehouse.streaming import jobs as S

from helpers import data_dir, rows_of

SOURCE = data_dir("sf0.001")


def as_folders(scratch: str, parts: int = 2) -> str:
    """The input tables as folders of several files, the way Spark writes them."""
    for name in os.listdir(SOURCE):
        data = pq.read_table(os.path.join(SOURCE, name))
        size = max(1, -(-data.num_rows // parts))
        os.makedirs(f"{scratch}/in/{name}")
        for i in range(parts):
            pq.write_table(data.slice(i * size, size), f"{scratch}/in/{name}/part-{i}.parquet")
    return scratch + "/in"


def test_streams_read_folder_tables(spark, scratch):
    folder = as_folders(scratch)
    for job in (
        S.encounter_gaps_stream, S.readmission_summary_stream, S.deidentify_patients_stream, S.erasure_requests_stream,
        S.storage_events_stream, S.access_by_principal_day_stream, S.audit_status_stream,
    ):
        assert rows_of(job(spark, folder)) == rows_of(job(spark, SOURCE)), job.__name__


def test_restart_with_other_shuffle_partitions(spark, scratch):
    data = pq.read_table(SOURCE + "/encounter_extract.parquet")
    half = data.num_rows // 2
    os.makedirs(scratch + "/in")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for i, partitions in enumerate(("7", "4")):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            pq.write_table(data.slice(i * half, half + i), f"{scratch}/in/{i}.parquet")
            stream = S.file_stream(spark, scratch + "/in", S.ENCOUNTER_RAW_SCHEMA)
            S.await_all([S.run_encounter_gaps_stream(stream, scratch + "/bronze", scratch + "/out", scratch + "/ck")])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    got = S.latest_patients(spark.read.parquet(scratch + "/out"), scratch + "/out")
    assert rows_of(got.select(*R.GAP_COLUMNS)) == rows_of(R.encounter_gaps(spark.read.parquet(SOURCE + "/encounter_extract.parquet")))


def test_gaps_do_not_depend_on_exchange_reuse(spark):
    encounters = spark.read.parquet(data_dir("sf0.01") + "/encounter_extract.parquet")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = rows_of(R.encounter_gaps(encounters))
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got == rows_of(R.encounter_gaps(encounters))


def test_audits_see_what_is_published_and_do_not_rewrite_it(spark, scratch):
    folder = as_folders(scratch)
    views.demographics_view(spark, folder)
    ctx = JobContext.open(spark, folder)
    name = ctx.lakehouse.table("patients")
    first = table_location(spark, name)
    assert all(r["success"] for r in quality.phi_audit_suite(spark, folder).collect() if "absent" in r["check"])
    assert table_location(spark, name) == first
    # A number made up for the test and one raw id slip into the published table.
    raw_id = ctx.read("patient_extract").select("id").first()[0]
    ctx.publish(spark.table(name).withColumn("ssn", F.lit("999-00-0000")).withColumn("id", F.lit(raw_id)), "silver", "patients")
    failed = {r["check"] for r in quality.phi_audit_suite(spark, folder).collect() if not r["success"]}
    assert "column 'ssn' absent" in failed
    assert not quality.silver_gate_suite(spark, folder).where("rule = 'ColumnCount = 15'").first()["success"]
    assert not deidentify.check_no_raw_ids(spark, folder).first()["success"]


def test_erased_subjects_stay_out_of_scheduled_refreshes(spark, scratch, monkeypatch):
    folder = as_folders(scratch)
    ctx = JobContext.open(spark, folder)
    subjects = requested_subjects(ctx.read("erasure_requests"))
    erased = subjects.select(keyed_token(SUBJECT, ctx.require_key()).alias("id"))
    everyone = deidentify.silver_frame(ctx).count()
    left = erasure.erase_subjects(spark, folder).count()
    assert left < everyone
    monkeypatch.setattr(refresh.Q, "gate_checks", lambda: [refresh.Q.row_count_positive()])
    refresh.lakehouse_refresh_job(spark, folder)
    silver = spark.table(ctx.lakehouse.table("patients"))
    assert silver.count() == left
    assert silver.join(erased, "id").isEmpty()


def test_day_folders_are_found_at_any_depth(spark, scratch):
    for prefix in ("", "a/", "a/b/c/d/e/"):
        os.makedirs(f"{scratch}/{prefix}2024/01/15", exist_ok=True)
        with open(f"{scratch}/{prefix}2024/01/15/x.json", "w") as file:
            file.write('{"Records": []}')
        os.rename(f"{scratch}/{prefix}2024/01/15/x.json", f"{scratch}/{prefix}2024/01/15/x.json.gz.tmp")
        with gzip.open(f"{scratch}/{prefix}2024/01/15/y.json.gz", "wt") as file:
            file.write('{"Records": []}')
    assert read_log_folder(spark, scratch, datetime.date(2024, 1, 15)).count() == 3
    assert read_log_folder(spark, scratch, datetime.date(2024, 1, 16)).count() == 0
