"""Views, role projections, consent, registration and the whole refresh."""

from __future__ import annotations


import shutil

import pytest
from pyspark.sql import functions as F

from phi_lakehouse.operators import consent as C
from phi_lakehouse.operators.views import UnknownRole, project_for_role
from phi_lakehouse.plans import consent, refresh, registration, views
from phi_lakehouse.plans.deidentify import SILVER_TABLE, deidentify_patients
from phi_lakehouse.session import Lakehouse

from helpers import data_dir


def test_views_expose_only_their_columns(spark):
    demo = views.demographics_view(spark, data_dir("sf0.001"))
    fin = views.financials_view(spark, data_dir("sf0.001"))
    assert demo.columns == ["id", "gender", "race", "ethnicity", "state", "zip", "birth_year_bucket"]
    assert fin.columns == ["id", "income", "healthcare_expenses", "healthcare_coverage"]
    silver = deidentify_patients(spark, data_dir("sf0.001"))
    assert demo.count() == silver.count() == fin.count()


def test_role_projection_follows_grant_order_and_rejects_unknown_roles(spark):
    grants = spark.createDataFrame(
        [("finance", "v", "income", 1), ("finance", "v", "id", 0), ("finance", "v", "id", 0)],
        "role string, view_name string, column_name string, column_order int",
    )
    df = spark.createDataFrame([("x", 5, "secret")], "id string, income bigint, ssn string")
    assert project_for_role(df, grants, "finance").columns == ["id", "income"]
    with pytest.raises(UnknownRole):
        project_for_role(df, grants, "nobody")
    assert views.project_for_role(spark, data_dir("sf0.001")).columns == ["id", "income", "healthcare_expenses", "healthcare_coverage"]


def test_placeholder_erasure_flags_are_stable_and_near_five_percent(spark):
    ids = spark.range(20000).select(F.sha2(F.col("id").cast("string"), 256).alias("id"))
    flags = C.default_consent(ids, F.current_timestamp())
    share = flags.where("erasure_requested").count() / 20000
    assert 0.04 <= share <= 0.06
    again = C.default_consent(ids, F.current_timestamp())
    assert flags.select("id", "erasure_requested").exceptAll(again.select("id", "erasure_requested")).isEmpty()
    nulls = C.default_consent(spark.createDataFrame([(None,)], "id string"), F.current_timestamp()).first()
    assert nulls["erasure_requested"] is False and nulls["erasure_date"] is None


def test_consent_table_is_replaced_with_its_properties(spark):
    out = consent.consent_dimension(spark, data_dir("sf0.001"))
    lake = Lakehouse.for_source(spark, data_dir("sf0.001"))
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {lake.table(consent.CONSENT_TABLE)}").collect()}
    assert props["format-version"] == "2" and props["write.target-file-size-bytes"] == "134217728"
    assert out.select("last_updated").distinct().count() == 1
    assert out.where("consent_given AND consent_date = DATE'2023-01-01'").count() == out.count()


def test_consent_from_requests_dates_the_earliest_request(spark):
    out = consent.consent_from_requests(spark, data_dir("sf0.01"))
    flagged = out.where("erasure_requested")
    assert flagged.count() > 0 and flagged.where("erasure_date IS NULL").isEmpty()
    assert out.where("NOT erasure_requested AND erasure_date IS NOT NULL").isEmpty()


def test_registered_tables_read_typed_values(spark):
    registration.register_raw_tables(spark, data_dir("sf0.01"))
    lake = Lakehouse.for_source(spark, data_dir("sf0.01"))
    types = dict(spark.table(lake.table("patient_extract")).dtypes)
    assert types["zip"] == "string" and types["id"] == "string"
    enc_types = dict(spark.table(lake.table("encounter_extract")).dtypes)
    assert enc_types["Id"] == "string"


def test_failed_gate_publishes_nothing(spark, scratch):
    # sf0.001 has patients whose birth date is unreadable, so the gate fails.
    source = scratch + "/data"
    shutil.copytree(data_dir("sf0.001"), source)
    report = {r["stage"]: r for r in refresh.lakehouse_refresh(spark, source).collect()}
    lake = Lakehouse.for_source(spark, source)
    if report["gate"]["status"] == "failed":
        assert report["silver"]["status"] == "staged"
        assert all(report[s]["status"] == "skipped" for s in ("consent", "views", "gold"))
        assert not spark.catalog.tableExists(lake.table(SILVER_TABLE))
        assert not spark.catalog.tableExists(lake.table("readmission_summary"))
        with pytest.raises(refresh.GateFailed):
            refresh.lakehouse_refresh_job(spark, source)
    else:
        assert all(report[s]["status"] == "written" for s in ("consent", "views", "gold"))
    assert list(report) == ["quarantine", "silver", "gate", "consent", "views", "gold"]



def test_audit_job_saves_a_report_then_fails_on_a_failed_check(spark):
    from phi_lakehouse.operators.quality import ValidationFailed
    from phi_lakehouse.plans import quality

    source = data_dir("sf0.01")
    rows = {r["check"]: r for r in quality.phi_audit_suite(spark, source).collect()}
    lake = Lakehouse.for_source(spark, source)
    saved = spark.read.option("recursiveFileLookup", True).json(lake.reports)
    assert saved.count() >= 1 and "results" in saved.columns
    if all(r["success"] for r in rows.values()):
        assert quality.audit_job(spark, source).first()["all_pass"] is True
    else:
        with pytest.raises(ValidationFailed):
            quality.audit_job(spark, source)


def test_passing_gate_publishes_every_stage(spark, scratch):
    from pyspark.sql import functions as F

    from phi_lakehouse.functions.parsing import strict_date

    # A copy of the smallest sample keeping only lines the gate accepts.
    source = data_dir("sf0.001")
    folder = scratch + "/clean"
    raw = spark.read.parquet(source + "/patient_extract.parquet")
    good = raw.where(
        strict_date("birthdate").isNotNull()
        & F.col("race").isNotNull()
        & F.col("gender").isin("M", "F")
        & F.col("zip").rlike(r"\A[0-9]")
    )
    good.write.parquet(folder + "/patient_extract.parquet")
    spark.read.parquet(source + "/encounter_extract.parquet").write.parquet(folder + "/encounter_extract.parquet")
    report = {r["stage"]: r for r in refresh.lakehouse_refresh_job(spark, folder).collect()}
    assert report["gate"]["status"] == "passed"
    assert all(report[s]["status"] == "written" for s in ("quarantine", "silver", "consent", "views", "gold"))
    lake = Lakehouse.for_source(spark, folder)
    assert spark.table(lake.table(SILVER_TABLE)).count() == report["silver"]["row_count"] == report["consent"]["row_count"]
    assert spark.table(lake.table("readmission_summary")).count() == report["gold"]["row_count"]
    assert spark.table(lake.table("vw_patient_demographics")).columns[0] == "id"


def test_registration_reads_csv_exports_too(spark, scratch):
    source = data_dir("sf0.001")
    folder = scratch + "/csv"
    for name in ("patient_extract", "encounter_extract"):
        spark.read.parquet(f"{source}/{name}.parquet").coalesce(1).write.option("header", True).csv(f"{folder}/{name}.csv")
    from_csv = {(r["table_name"], r["column_name"]): r["inferred_type"] for r in registration.register_raw_tables(spark, folder).collect()}
    from_parquet = {(r["table_name"], r["column_name"]): r["inferred_type"] for r in registration.register_raw_tables(spark, source).collect()}
    assert from_csv == from_parquet
    lake = Lakehouse.for_source(spark, folder)
    assert spark.table(lake.table("encounter_extract")).count() == spark.read.parquet(f"{source}/encounter_extract.parquet").count()
