"""The step-by-step operators compose into the same results as the whole jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from phi_lakehouse.functions.tokens import keyed_token
from phi_lakehouse.operators import consent as C
from phi_lakehouse.operators import deid as D
from phi_lakehouse.operators import quality as Q
from phi_lakehouse.operators import readmission as R
from phi_lakehouse.operators.audit import flatten_events, storage_events
from phi_lakehouse.operators.ingest import drop_overflow, split_malformed
from phi_lakehouse.sources.raw import read_encounter_extract, read_patient_extract, scan_csv_lenient
from phi_lakehouse.sources.trail import read_trail_objects

from helpers import data_dir
from helpers import rows_of


def test_step_by_step_deidentification_equals_the_projection(spark, key):
    raw = read_patient_extract(spark, data_dir("odd") + "/patient_extract.parquet")
    clean, _ = split_malformed(raw)
    steps = drop_overflow(clean)
    steps = D.resolve_types(steps, D.TYPE_REPAIRS)
    steps = D.drop_identifiers(steps)
    steps = D.tokenize_keyed(steps, "id", key)
    steps = D.truncate_zip(steps)
    steps = D.bucket_birth_year(steps)
    steps = D.drop_dates(steps).select(*D.SILVER_COLUMNS)
    assert rows_of(steps) == rows_of(D.deidentify(clean, D.DeidPolicy(), key))


def test_random_tokens_replace_only_their_column(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2)], "id string, n int")
    out = D.tokenize_random(df, "id").collect()
    assert [r["n"] for r in out] == [1, 2] and out[0]["id"] != out[1]["id"]


def test_step_by_step_readmission_equals_the_summary(spark, key):
    enc = read_encounter_extract(spark, data_dir("sf0.01") + "/encounter_extract.parquet")
    raw = read_patient_extract(spark, data_dir("sf0.01") + "/patient_extract.parquet")
    clean, _ = split_malformed(raw)
    silver = D.deidentify(clean, D.DeidPolicy(), key)
    parsed = R.parse_encounters(enc)
    flagged = R.gap_days(R.previous_stop(parsed)).withColumn("is_readmission", R.flag_readmission(F.col("days_since_last")))
    per_patient = R.patient_counts(flagged).select(
        keyed_token("patient", key).alias("patient_token"), "encounters", "readmissions"
    )
    counts = R.cohort_counts(R.join_demographics(per_patient, silver))
    expected = R.readmission_summary(enc, silver, key).drop("readmission_rate")
    assert rows_of(counts) == rows_of(expected)


def test_flag_erasure_and_summary_helpers(spark):
    df = spark.range(5000).select(F.sha2(F.col("id").cast("string"), 256).alias("id"))
    flagged = C.flag_erasure(df)
    assert flagged.where("erasure_requested AND erasure_date IS NULL").isEmpty()
    results = spark.createDataFrame([(1, "a", True), (2, "b", False)], "seq int, check string, success boolean")
    row = Q.validation_summary(results).first()
    assert (row["checks_passed"], row["checks_total"], row["all_pass"]) == (1, 2, False)


def test_storage_records_and_lenient_scan(spark, scratch):
    objects = read_trail_objects(spark, data_dir("sf0.01") + "/trail_files.parquet")
    assert storage_events(objects).count() == flatten_events(objects).count()
    # Made-up export lines for the test: a good line and a fused, over-wide one.
    path = scratch + "/p.csv"
    from phi_lakehouse.sources.raw import PATIENT_FIELDS

    with open(path, "w") as f:
        f.write(",".join(PATIENT_FIELDS) + "\n" + ",".join(["a"] * 28) + "\n" + ",".join(["b"] * 36) + "\n")
    assert [r["id"] for r in scan_csv_lenient(spark, path).collect()] == ["a"]
