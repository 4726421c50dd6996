"""Every job with a DuckDB statement of its result matches it on the real test tables."""

from __future__ import annotations

import pytest

from phi_lakehouse.plans import audit, deidentify, erasure, profiling, quality, readmission, refresh, registration, release
from phi_lakehouse.streaming import jobs as streams

from helpers import data_dir
from helpers import duck_rows, rows_of

CASES = {
    "readmission_summary": (readmission.readmission_summary, readmission.READMISSION_SUMMARY_SQL),
    "encounter_gaps": (readmission.encounter_gaps, readmission.ENCOUNTER_GAPS_SQL),
    "readmission_summary_as_written": (
        readmission.readmission_summary_as_written,
        readmission.READMISSION_SUMMARY_AS_WRITTEN_SQL,
    ),
    "readmission_summary_after_erasure": (
        readmission.readmission_summary_after_erasure,
        readmission.READMISSION_SUMMARY_AFTER_ERASURE_SQL,
    ),
    "unmatched_encounters": (readmission.unmatched_encounters, readmission.UNMATCHED_ENCOUNTERS_SQL),
    "gap_days_quantiles": (readmission.gap_days_quantiles_approx, readmission.GAP_DAYS_QUANTILES_SQL),
    "readmission_by_encounter_class": (
        readmission.readmission_by_encounter_class,
        readmission.READMISSION_BY_ENCOUNTER_CLASS_SQL,
    ),
    "claim_cost_by_cohort": (readmission.claim_cost_by_cohort, readmission.CLAIM_COST_BY_COHORT_SQL),
    "care_episodes": (readmission.care_episodes, readmission.CARE_EPISODES_SQL),
    "inpatient_census": (release.inpatient_census, release.INPATIENT_CENSUS_SQL),
    "identified_data_access": (audit.identified_data_access, audit.IDENTIFIED_DATA_ACCESS_SQL),
    "check_no_raw_ids": (deidentify.check_no_raw_ids, deidentify.CHECK_NO_RAW_IDS_SQL),
    "ingest_reconciliation": (deidentify.ingest_reconciliation, deidentify.INGEST_RECONCILIATION_SQL),
    "register_raw_tables": (registration.register_raw_tables, registration.REGISTER_RAW_TABLES_SQL),
    "erase_subject_encounters": (erasure.erase_subject_encounters, erasure.ERASE_SUBJECT_ENCOUNTERS_SQL),
    "erase_raw_patient_rows": (erasure.erase_raw_patient_rows, erasure.ERASE_RAW_PATIENT_ROWS_SQL),
    "phi_audit_suite": (quality.phi_audit_suite, quality.PHI_AUDIT_SUITE_SQL),
    "policy_audit_suite": (quality.policy_audit_suite, quality.POLICY_AUDIT_SUITE_SQL),
    "silver_gate_suite": (quality.silver_gate_suite, quality.SILVER_GATE_SUITE_SQL),
    "check_schema_drift": (quality.check_schema_drift, quality.CHECK_SCHEMA_DRIFT_SQL),
    "lakehouse_refresh": (refresh.lakehouse_refresh, refresh.LAKEHOUSE_REFRESH_SQL),
    "profile_table": (profiling.profile_table, profiling.PROFILE_TABLE_SQL),
    "profile_columns": (profiling.profile_columns, profiling.PROFILE_COLUMNS_SQL),
    "profile_numeric": (profiling.profile_numeric, profiling.PROFILE_NUMERIC_SQL),
    "profile_histogram": (profiling.profile_histogram, profiling.PROFILE_HISTOGRAM_SQL),
    "profile_top_values": (profiling.profile_top_values, profiling.PROFILE_TOP_VALUES_SQL),
    "profile_associations": (profiling.profile_associations, profiling.PROFILE_ASSOCIATIONS_SQL),
    "profile_category_associations": (
        profiling.profile_category_associations,
        profiling.PROFILE_CATEGORY_ASSOCIATIONS_SQL,
    ),
    "storage_access_events": (audit.storage_access_events, audit.STORAGE_ACCESS_EVENTS_SQL),
    "audit_status": (audit.audit_status, audit.AUDIT_STATUS_SQL),
    "latest_storage_events": (audit.latest_storage_events, audit.LATEST_STORAGE_EVENTS_SQL),
    "audit_status_by_day": (audit.audit_status_by_day, audit.AUDIT_STATUS_BY_DAY_SQL),
    "access_by_principal_day": (audit.access_by_principal_day, audit.ACCESS_BY_PRINCIPAL_DAY_SQL),
    "encounter_gaps_stream": (streams.encounter_gaps_stream, readmission.ENCOUNTER_GAPS_SQL),
    "readmission_summary_stream": (streams.readmission_summary_stream, readmission.READMISSION_SUMMARY_SQL),
    "storage_events_stream": (streams.storage_events_stream, audit.STORAGE_ACCESS_EVENTS_SQL),
    "access_by_principal_day_stream": (streams.access_by_principal_day_stream, audit.ACCESS_BY_PRINCIPAL_DAY_SQL),
    "audit_status_stream": (streams.audit_status_stream, audit.AUDIT_STATUS_STREAM_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb(spark, name, folder):
    job, sql = CASES[name]
    source = data_dir(folder)
    assert rows_of(job(spark, source)) == duck_rows(source, sql)
