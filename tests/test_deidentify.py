"""Reading over-wide lines, quarantine split and the silver projection."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from phi_lakehouse.operators.deid import SILVER_COLUMNS, DeidPolicy, birth_year_bucket, deidentify, truncated_zip
from phi_lakehouse.operators.ingest import QUARANTINE_REASON, split_malformed, stamp_quarantine
from phi_lakehouse.plans import deidentify as jobs
from phi_lakehouse.sources.raw import OVERFLOW_FIELDS, PATIENT_FIELDS, read_csv_with_overflow, read_patient_extract

from helpers import data_dir


def test_zip_keeps_first_three_characters(spark):
    df = spark.createDataFrame([("02134",), ("00000",), ("12",), (None,), ("1418",), ("02134-5521",)], "zip string")
    assert [r[0] for r in df.select(truncated_zip()).collect()] == ["021", "000", "12", None, "141", "021"]


def test_birth_year_bucket_rounds_down_to_five(spark):
    values = ["1962-01-01", "1967-06-30", "1964-12-31", "1965-01-01", None, "1962-02-30", "junk"]
    df = spark.createDataFrame([(v,) for v in values], "birthdate string")
    assert [r[0] for r in df.select(birth_year_bucket()).collect()] == [1960, 1965, 1960, 1965, None, None, None]


def _write_csv(folder: str, lines: list[str]) -> str:
    path = os.path.join(folder, "patients.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_over_wide_lines_survive_column_pruning(spark, scratch):
    # Made-up patient lines for the test: one well-formed, one fused (36 fields), one with a
    # quoted comma, one short.
    header = ",".join(PATIENT_FIELDS)
    good = ",".join(["p1"] + ["x"] * 27)
    fused = ",".join(["p2"] + ["y"] * 35)
    quoted = ",".join(["p3", '"a, b"'] + ["z"] * 26)
    short = ",".join(["p4", "w"])
    df = read_csv_with_overflow(spark, _write_csv(scratch, [header, good, fused, quoted, short]))
    clean, bad = split_malformed(df)
    assert clean.count() == 3 and bad.count() == 1
    assert [r[0] for r in bad.select("id").collect()] == ["p2"]
    assert bad.select("col35").first()[0] == "y"
    assert clean.select("id").count() == 3


def test_split_is_a_partition_of_the_input(spark):
    raw = read_patient_extract(spark, data_dir("odd") + "/patient_extract.parquet")
    clean, bad = split_malformed(raw)
    assert clean.count() + bad.count() == raw.count()
    assert bad.where(F.coalesce(*[F.col(c) for c in OVERFLOW_FIELDS]).isNull()).count() == 0


def test_quarantine_keeps_raw_text_and_stamps_one_time(spark):
    raw = read_patient_extract(spark, data_dir("sf0.01") + "/patient_extract.parquet")
    _, bad = split_malformed(raw)
    stamped = stamp_quarantine(bad, F.lit("2024-01-01 00:00:00").cast("timestamp"))
    assert stamped.columns == list(PATIENT_FIELDS + OVERFLOW_FIELDS) + ["quarantine_reason", "quarantine_ts"]
    assert stamped.select("quarantine_reason", "quarantine_ts").distinct().count() == 1
    assert stamped.first()["quarantine_reason"] == QUARANTINE_REASON
    assert stamped.exceptAll(bad.select("*", F.lit(QUARANTINE_REASON), F.lit("2024-01-01 00:00:00").cast("timestamp"))).isEmpty()


def test_silver_has_the_fifteen_columns_and_no_identifiers(spark, key):
    raw = read_patient_extract(spark, data_dir("sf0.01") + "/patient_extract.parquet")
    clean, _ = split_malformed(raw)
    silver = deidentify(clean, DeidPolicy(), key)
    assert tuple(silver.columns) == SILVER_COLUMNS
    assert dict(silver.dtypes)["fips"] == "bigint" and dict(silver.dtypes)["healthcare_expenses"] == "double"
    assert silver.join(raw.select("id"), "id", "left_semi").isEmpty()


def test_rerun_with_the_same_key_gives_the_same_rows(spark):
    a = jobs.deidentify_patients(spark, data_dir("sf0.001")).collect()
    b = jobs.deidentify_patients(spark, data_dir("sf0.001")).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_quarantine_appends_and_returns_only_this_run(spark):
    first = jobs.quarantine_patient_rows(spark, data_dir("sf0.001")).count()
    second = jobs.quarantine_patient_rows(spark, data_dir("sf0.001")).count()
    from phi_lakehouse.plans.context import JobContext

    total = spark.read.parquet(jobs.quarantine_path(JobContext.open(spark, data_dir("sf0.001")))).count()
    assert first == second and total >= first + second


def test_unlinked_ids_are_fresh_and_rows_otherwise_equal(spark):
    unlinked = jobs.deidentify_patients_unlinked(spark, data_dir("sf0.01"))
    keyed = jobs.deidentify_patients(spark, data_dir("sf0.01"))
    rest = [c for c in SILVER_COLUMNS if c != "id"]
    assert unlinked.select(rest).exceptAll(keyed.select(rest)).isEmpty()
    assert keyed.select(rest).exceptAll(unlinked.select(rest)).isEmpty()
    assert unlinked.select("id").distinct().count() == unlinked.count()
    raw_ids = spark.read.parquet(data_dir("sf0.01") + "/patient_extract.parquet").select("id")
    assert unlinked.join(raw_ids, "id", "left_semi").isEmpty()
    assert unlinked.join(keyed.select("id"), "id", "left_semi").isEmpty()


def test_encounter_tokens_join_silver(spark):
    enc = jobs.deidentified_encounters(spark, data_dir("sf0.01"))
    silver = jobs.deidentify_patients(spark, data_dir("sf0.01"))
    raw_enc = spark.read.parquet(data_dir("sf0.01") + "/encounter_extract.parquet")
    raw_pat = spark.read.parquet(data_dir("sf0.01") + "/patient_extract.parquet")
    clean, _ = split_malformed(raw_pat)
    expected = raw_enc.join(clean.select(F.col("id").alias("PATIENT")).distinct(), "PATIENT", "left_semi").count()
    joined = enc.join(silver.select(F.col("id").alias("PATIENT")).distinct(), "PATIENT", "left_semi").count()
    assert joined == expected and enc.count() == raw_enc.count()


def test_strict_reading_also_catches_short_lines(spark, scratch):
    from phi_lakehouse.operators.ingest import split_malformed_strict
    from phi_lakehouse.sources.raw import read_csv_strict

    # Made-up patient lines for the test: good, fused, quoted comma, short, trailing empties.
    header = ",".join(PATIENT_FIELDS)
    lines = [
        header,
        ",".join(["p1"] + ["x"] * 27),
        ",".join(["p2"] + ["y"] * 35),
        ",".join(["p3", '"a, b"', '"say ""hi"""'] + ["z"] * 25),
        ",".join(["p4", "w"]),
        ",".join(["p5"] + [""] * 27),
    ]
    df = read_csv_strict(spark, _write_csv(scratch, lines))
    clean, bad = split_malformed_strict(df, len(PATIENT_FIELDS))
    assert sorted(r["id"] for r in clean.select("id").collect()) == ["p1", "p3", "p5"]
    assert sorted(r["id"] for r in bad.select("id").collect()) == ["p2", "p4"]
    assert clean.where("id = 'p3'").first()["birthdate"] == "a, b"


def test_jobs_read_csv_exports_like_parquet_tables(spark, scratch):
    from phi_lakehouse.plans.readmission import readmission_summary
    from helpers import rows_of

    source = data_dir("sf0.001")
    folder = scratch + "/csv"
    for name in ("patient_extract", "encounter_extract"):
        df = spark.read.parquet(f"{source}/{name}.parquet")
        df.coalesce(1).write.option("header", True).csv(f"{folder}/{name}.csv")
    assert rows_of(readmission_summary(spark, folder)) == rows_of(readmission_summary(spark, source))


def test_without_overflow_columns_everything_is_clean_and_nothing_is_appended(spark, scratch):
    from phi_lakehouse.sources.sinks import append_if_any

    df = spark.createDataFrame([("a", "x"), ("b", None)], "id string, color string")
    clean, bad = split_malformed(df)
    assert clean.count() == 2 and bad.isEmpty()
    assert append_if_any(stamp_quarantine(bad), scratch + "/quarantine") is False
    assert not os.path.exists(scratch + "/quarantine")


def test_lines_wider_than_all_overflow_columns_keep_their_whole_text(spark, scratch):
    from phi_lakehouse.sources.raw import read_csv_strict

    header = ",".join(PATIENT_FIELDS)
    # Made-up lines: 41 fields, the first one or all overflow columns but the last ones empty.
    wide = ["", *[f"f{i}" for i in range(1, 39)], '"a,b"', "last"]
    sparse = [*[f"f{i}" for i in range(28)], *[""] * 12, "last"]
    path = _write_csv(scratch, [header, ",".join(wide), ",".join(sparse), ",".join(f"f{i}" for i in range(28))])
    for df in (read_csv_with_overflow(spark, path), read_csv_strict(spark, path)):
        texts = [r[0] for r in df.select(OVERFLOW_FIELDS[-1]).collect()]
        assert texts == ['f35,f36,f37,f38,"a,b",last', ",,,,,last", None]
        assert df.where(f"{OVERFLOW_FIELDS[0]} = 'f28'").count() == 1
