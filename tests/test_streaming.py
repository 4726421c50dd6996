"""Streams fed in several files, stopped and restarted, end equal to the batch jobs."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from phi_lakehouse.operators import audit as A
from phi_lakehouse.operators import readmission as R
from phi_lakehouse.operators.deid import DeidPolicy, deidentify
from phi_lakehouse.operators.erasure import erase_by_key, requested_subjects
from phi_lakehouse.operators.ingest import drop_overflow, split_malformed
from phi_lakehouse.plans.context import JobContext
from phi_lakehouse.sources.raw import ENCOUNTER_RAW_SCHEMA, PATIENT_RAW_SCHEMA
from phi_lakehouse.sources.trail import TRAIL_OBJECT_SCHEMA
from phi_lakehouse.streaming import jobs as S

from helpers import data_dir
from helpers import rows_of

SOURCE = data_dir("sf0.01")


def land(table: str, folder: str, parts: int, which: range) -> None:
    """Writes slices ``which`` of a table, cut into ``parts`` in table order, as arriving files."""
    data = pq.read_table(os.path.join(SOURCE, table + ".parquet"))
    size = -(-data.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in which:
        pq.write_table(data.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_encounter_gaps_stream_places_late_lines(spark, scratch):
    landing, out, bronze, ck = (scratch + p for p in ("/in", "/gaps", "/bronze", "/ck"))
    for batch in (range(0, 3), range(3, 6)):  # stop after three files, restart for the rest
        land("encounter_extract", landing, 6, batch)
        stream = S.file_stream(spark, landing, ENCOUNTER_RAW_SCHEMA, "*.parquet", max_files=1)
        # The fourth batch writes its buckets whole, the others only the patients they touch.
        S.await_all([S.run_encounter_gaps_stream(stream, bronze, out, ck, buckets=8, merge_every=4)])
    expected = R.encounter_gaps(spark.read.parquet(SOURCE + "/encounter_extract.parquet"))
    got = S.latest_patients(spark.read.parquet(out), out).select(*R.GAP_COLUMNS)
    assert rows_of(got) == rows_of(expected)


def test_a_batch_writes_only_the_patients_it_touches(spark, scratch):
    landing, out = scratch + "/in", scratch + "/gaps"
    land("encounter_extract", landing, 1, range(1))
    encounters = spark.read.parquet(SOURCE + "/encounter_extract.parquet")
    patient = encounters.where("PATIENT is not null").agg(F.min("PATIENT")).first()[0]
    mine = encounters.where(F.col("PATIENT") == patient)
    for late in (None, mine.limit(1), spark.createDataFrame([{"Id": "late"}], ENCOUNTER_RAW_SCHEMA)):
        if late is not None:
            pq.write_table(late.toArrow(), f"{landing}/late-{late.first()['Id']}.parquet")
        stream = S.file_stream(spark, landing, ENCOUNTER_RAW_SCHEMA, "*.parquet")
        S.await_all([S.run_encounter_gaps_stream(stream, scratch + "/bronze", out, scratch + "/ck", buckets=2)])
    written = spark.read.parquet(out)
    versions = [r[0] for r in written.select("_version").distinct().orderBy("_version").collect()]
    assert len(versions) == 3
    per_version = {v: written.where(F.col("_version") == v).select("patient").distinct().collect() for v in versions[1:]}
    assert [[r[0] for r in rows] for rows in per_version.values()] == [[patient], [None]]
    got = S.latest_patients(written, out).select(*R.GAP_COLUMNS)
    assert rows_of(got) == rows_of(R.encounter_gaps(spark.read.schema(ENCOUNTER_RAW_SCHEMA).parquet(landing)))


def test_readmission_stream_ends_equal_to_the_batch_summary(spark, scratch):
    ctx = JobContext.open(spark, SOURCE)
    from phi_lakehouse.plans.deidentify import silver_frame

    silver = silver_frame(ctx)
    spark.sql("CREATE DATABASE IF NOT EXISTS stream_test")
    table = "stream_test.gold"
    landing = scratch + "/in"
    for batch in (range(0, 2), range(2, 5)):
        land("encounter_extract", landing, 5, batch)
        stream = S.file_stream(spark, landing, ENCOUNTER_RAW_SCHEMA, "*.parquet", max_files=1)
        q = S.run_readmission_stream(ctx, stream, silver, scratch + "/bronze", scratch + "/counts", table,
                                     scratch + "/gold", scratch + "/ck", buckets=8)
        S.await_all([q])
    expected = R.readmission_summary(spark.read.parquet(SOURCE + "/encounter_extract.parquet"), silver, ctx.require_key())
    assert rows_of(spark.table(table)) == rows_of(expected)


def test_deidentify_stream_splits_every_line_exactly_once(spark, scratch):
    ctx = JobContext.open(spark, SOURCE)
    landing = scratch + "/in"
    for batch in (range(0, 2), range(2, 4)):
        land("patient_extract", landing, 4, batch)
        stream = S.file_stream(spark, landing, PATIENT_RAW_SCHEMA, "*.parquet", max_files=1)
        S.await_all(S.run_deidentify_stream(ctx, stream, scratch + "/silver", scratch + "/quarantine", scratch + "/ck"))
    raw = spark.read.parquet(SOURCE + "/patient_extract.parquet")
    clean, bad = split_malformed(raw)
    assert rows_of(spark.read.parquet(scratch + "/silver")) == rows_of(deidentify(drop_overflow(clean), DeidPolicy(), ctx.require_key()))
    quarantined = spark.read.parquet(scratch + "/quarantine")
    assert rows_of(quarantined.drop("quarantine_ts", "quarantine_reason")) == rows_of(bad)


def test_erasure_stream_ends_equal_to_erasing_all_requests(spark, scratch):
    ctx = JobContext.open(spark, SOURCE)
    spark.sql("CREATE DATABASE IF NOT EXISTS stream_test")
    table = "stream_test.erased"
    schema = spark.read.parquet(SOURCE + "/erasure_requests.parquet").schema
    landing = scratch + "/in"
    for batch in (range(0, 2), range(2, 3)):
        land("erasure_requests", landing, 3, batch)
        stream = S.file_stream(spark, landing, schema, "*.parquet", max_files=1)
        S.await_all([S.run_erasure_stream(ctx, stream, table, scratch + "/silver", scratch + "/log", scratch + "/ck")])
    raw = spark.read.parquet(SOURCE + "/patient_extract.parquet")
    clean, _ = split_malformed(raw)
    subjects = requested_subjects(spark.read.parquet(SOURCE + "/erasure_requests.parquet"))
    tagged = drop_overflow(clean).withColumn("_raw", F.col("id"))
    expected = erase_by_key(deidentify(tagged, DeidPolicy(), ctx.require_key(), carry=("_raw",)), subjects, "_raw").drop("_raw")
    got = spark.table(table).drop(S.ERASURE_KEY)
    assert rows_of(got) == rows_of(expected)
    assert S.erasure_stream_log(spark, scratch + "/log").count() == 3


def test_trail_streams_end_equal_to_the_batch_jobs(spark, scratch):
    landing = scratch + "/in"
    spark.sql("CREATE DATABASE IF NOT EXISTS stream_test")
    for batch in (range(0, 2), range(2, 4)):
        land("trail_files", landing, 4, batch)
        objects = S.file_stream(spark, landing, TRAIL_OBJECT_SCHEMA, "*.parquet", max_files=1)
        events_q = S._writer(A.flatten_events(objects), scratch + "/ck_events", S.AVAILABLE_NOW).format("parquet").start(scratch + "/events")
        counts_q = (
            S._writer(A.access_by_principal_day(A.flatten_events(objects)), scratch + "/ck_counts", S.AVAILABLE_NOW)
            .outputMode("complete")
            .foreachBatch(S._publish_complete("stream_test.counts", scratch + "/counts"))
            .start()
        )
        S.await_all([events_q, counts_q])
    batch_objects = spark.read.parquet(SOURCE + "/trail_files.parquet")
    assert rows_of(spark.read.parquet(scratch + "/events")) == rows_of(A.flatten_events(batch_objects))
    assert rows_of(spark.table("stream_test.counts")) == rows_of(A.access_by_principal_day(A.flatten_events(batch_objects)))


def test_finished_streams_recover_their_tables_in_a_fresh_catalog(spark):
    from phi_lakehouse.session import Lakehouse

    source = data_dir("sf0.001")
    lake = Lakehouse.for_source(spark, source)
    cases = [
        (S.access_by_principal_day_stream, "access_by_principal_day_stream"),
        (S.audit_status_stream, "audit_status_stream"),
        (S.erasure_requests_stream, "patients_erasure_stream"),
        (S.readmission_summary_stream, "readmission_summary_stream"),
    ]
    for job, table in cases:
        first = rows_of(job(spark, source))
        # A new session's catalog knows nothing; dropping the external table leaves its files.
        spark.sql(f"DROP TABLE IF EXISTS {lake.table(table)}")
        assert rows_of(job(spark, source)) == first, table


def test_a_replayed_batch_supersedes_the_failed_attempt(spark, scratch):
    # A first attempt of batch 0 that stopped after landing only half of its lines.
    enc = spark.read.parquet(SOURCE + "/encounter_extract.parquet")
    half = enc.limit(enc.count() // 2)
    S._land_encounters(half, 0, scratch + "/bronze", 8)
    history, _ = S._land_encounters(enc, 0, scratch + "/bronze", 8)
    assert history.drop("_bucket", "_batch").count() == enc.count()
    assert rows_of(history.drop("_bucket", "_batch")) == rows_of(enc)


def test_uncommitted_versions_are_never_read(spark, scratch):
    # Data files of a version whose writer failed before recording its commit.
    out = scratch + "/out"
    good = spark.createDataFrame([(1, "a")], "_bucket int, v string")
    S._append_version(good, out, "_bucket", version="000000000001-a")
    spark.createDataFrame([(1, "partial", "000000000002-b")], "_bucket int, v string, _version string").write.mode(
        "append"
    ).partitionBy("_bucket", "_version").parquet(out)
    got = S.latest_versions(spark.read.parquet(out), "_bucket", committed_under=out)
    assert [r["v"] for r in got.collect()] == ["a"]


@pytest.fixture
def unknown_sizes(spark):
    """Tables count as too large to be sent to every task, unless the code says otherwise."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_a_large_batch_is_not_read_by_one_task(spark, scratch, unknown_sizes):
    enc = spark.read.parquet(SOURCE + "/encounter_extract.parquet")
    history, _ = S._land_encounters(enc, 0, scratch + "/bronze", 8)
    rows = history.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert sum(rows) == enc.count() and max(rows) < sum(rows) / 2


def test_counts_of_one_version_are_not_dealt_by_version(spark, scratch, unknown_sizes):
    out = scratch + "/counts"
    counts = spark.range(8000).selectExpr("cast(id as string) as patient", "1L as encounters", "cast(id % 8 as int) as _bucket")
    S._append_version(counts, out, "_bucket", version="000000000000-a")
    latest = S.latest_patients(spark.read.parquet(out), out)
    assert "hashpartitioning(_version" not in latest._jdf.queryExecution().executedPlan().toString()
    assert latest.count() == 8000
