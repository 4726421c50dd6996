"""Physical plan shapes: no Python evaluation, no needless shuffles, one scan per suite."""

from __future__ import annotations

import datetime as dt

from phi_lakehouse.operators import audit as A
from phi_lakehouse.operators import profile as P
from phi_lakehouse.operators import quality as Q
from phi_lakehouse.operators import readmission as R
from phi_lakehouse.operators.deid import DeidPolicy, deidentify
from phi_lakehouse.operators.ingest import split_malformed
from phi_lakehouse.sources.raw import read_encounter_extract, read_patient_extract
from phi_lakehouse.sources.trail import read_trail_objects

from helpers import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def python_free(plan: str) -> bool:
    return "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_deidentification_is_one_scan_without_shuffle(spark, key):
    raw = read_patient_extract(spark, data_dir("sf0.01") + "/patient_extract.parquet")
    clean, _ = split_malformed(raw)
    plan = plan_of(deidentify(clean, DeidPolicy(), key))
    assert "Exchange" not in plan and plan.count("FileScan") == 1 and python_free(plan)


def test_a_quality_suite_reads_the_table_once(spark, key):
    raw = read_patient_extract(spark, data_dir("sf0.01") + "/patient_extract.parquet")
    clean, _ = split_malformed(raw)
    silver = deidentify(clean, DeidPolicy(), key)
    for results in (Q.audit_results(silver, Q.phi_audit_checks()), Q.rule_results(silver, Q.gate_checks())):
        plan = plan_of(results)
        assert plan.count("FileScan") == 1 and python_free(plan)


def test_jobs_plan_without_python(spark, key):
    enc = read_encounter_extract(spark, data_dir("sf0.01") + "/encounter_extract.parquet")
    raw = read_patient_extract(spark, data_dir("sf0.01") + "/patient_extract.parquet")
    clean, _ = split_malformed(raw)
    silver = deidentify(clean, DeidPolicy(), key)
    objects = read_trail_objects(spark, data_dir("sf0.01") + "/trail_files.parquet")
    frames = [
        R.readmission_summary(enc, silver, key),
        P.column_profile(raw, "patient_extract"),
        P.top_values(raw),
        P.cramers_v_pairs(raw),
        P.identifier_candidates(raw),
        A.audit_status_by_day(objects, dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
        A.access_by_principal_day(A.flatten_events(objects)),
    ]
    for df in frames:
        assert python_free(plan_of(df))


def test_sequencing_range_partitions_the_full_order(spark):
    enc = read_encounter_extract(spark, data_dir("sf0.01") + "/encounter_extract.parquet")
    plan = plan_of(R.encounter_gaps(enc))
    assert "rangepartitioning(patient" in plan


def test_top_values_limit_each_task_before_the_shuffle(spark):
    raw = read_patient_extract(spark, data_dir("sf0.01") + "/patient_extract.parquet")
    plan = plan_of(P.top_values(raw))
    assert plan.count("WindowGroupLimit") >= 2
