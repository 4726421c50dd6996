"""Command-line runner: ``python -m phi_lakehouse JOB SOURCE_DIR [--show N]``.

Runs one job on a folder of input tables in the current Spark session (for example under
``spark-submit``) and prints the first rows of its result.  Jobs that publish tables do so
as part of the run.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from phi_lakehouse.plans import audit, consent, consistency, deidentify, erasure, everywhere, profiling, quality, readmission, refresh, registration, release, repair, retention, views
from phi_lakehouse.streaming import jobs as streams


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by name."""
    return {
        "deidentify_patients": deidentify.deidentify_patients,
        "quarantine_patient_rows": deidentify.quarantine_patient_rows,
        "deidentify_patients_unlinked": deidentify.deidentify_patients_unlinked,
        "deidentified_encounters": deidentify.deidentified_encounters,
        "check_no_raw_ids": deidentify.check_no_raw_ids,
        "ingest_reconciliation": deidentify.ingest_reconciliation,
        "register_raw_tables": registration.register_raw_tables,
        "readmission_summary": readmission.readmission_summary,
        "encounter_gaps": readmission.encounter_gaps,
        "readmission_summary_as_written": readmission.readmission_summary_as_written,
        "readmission_summary_after_erasure": readmission.readmission_summary_after_erasure,
        "unmatched_encounters": readmission.unmatched_encounters,
        "gap_days_quantiles_approx": readmission.gap_days_quantiles_approx,
        "readmission_by_encounter_class": readmission.readmission_by_encounter_class,
        "claim_cost_by_cohort": readmission.claim_cost_by_cohort,
        "consent_dimension": consent.consent_dimension,
        "consent_from_requests": consent.consent_from_requests,
        "erase_subjects": erasure.erase_subjects,
        "erase_subject_encounters": erasure.erase_subject_encounters,
        "erase_raw_patient_rows": erasure.erase_raw_patient_rows,
        "erasure_log": erasure.erasure_log,
        "erase_everywhere": everywhere.erase_everywhere,
        "rebuild_from_silver": everywhere.rebuild_from_silver,
        "trace_erased_subjects": retention.trace_erased_subjects,
        "recover_fused_patients": repair.recover_fused_patients,
        "hold_back_invalid_patients": repair.hold_back_invalid_patients,
        "reidentification_risk": views.reidentification_risk,
        "identified_data_access": audit.identified_data_access,
        "care_episodes": readmission.care_episodes,
        "inpatient_census": release.inpatient_census,
        "release_encounters": release.release_encounters,
        "find_leaked_identifiers": consistency.find_leaked_identifiers,
        "audit_published_tables": consistency.audit_published_tables,
        "demographics_view": views.demographics_view,
        "financials_view": views.financials_view,
        "project_for_role": views.project_for_role,
        "phi_audit_suite": quality.phi_audit_suite,
        "silver_gate_suite": quality.silver_gate_suite,
        "policy_audit_suite": quality.policy_audit_suite,
        "validation_report": quality.validation_report,
        "check_schema_drift": quality.check_schema_drift,
        "audit_job": quality.audit_job,
        "profile_table": profiling.profile_table,
        "profile_columns": profiling.profile_columns,
        "profile_columns_approx": profiling.profile_columns_approx,
        "profile_numeric": profiling.profile_numeric,
        "profile_numeric_approx": profiling.profile_numeric_approx,
        "profile_histogram": profiling.profile_histogram,
        "profile_top_values": profiling.profile_top_values,
        "profile_associations": profiling.profile_associations,
        "profile_category_associations": profiling.profile_category_associations,
        "discover_identifiers": profiling.discover_identifiers,
        "storage_access_events": audit.storage_access_events,
        "audit_status": audit.audit_status,
        "latest_storage_events": audit.latest_storage_events,
        "audit_status_by_day": audit.audit_status_by_day,
        "access_by_principal_day": audit.access_by_principal_day,
        "distinct_principals_approx": audit.distinct_principals_approx,
        "lakehouse_refresh": refresh.lakehouse_refresh,
        "lakehouse_refresh_job": refresh.lakehouse_refresh_job,
        "deidentify_patients_stream": streams.deidentify_patients_stream,
        "erasure_requests_stream": streams.erasure_requests_stream,
        "encounter_gaps_stream": streams.encounter_gaps_stream,
        "readmission_summary_stream": streams.readmission_summary_stream,
        "storage_events_stream": streams.storage_events_stream,
        "access_by_principal_day_stream": streams.access_by_principal_day_stream,
        "audit_status_stream": streams.audit_status_stream,
    }


def main(argv: list[str] | None = None) -> None:
    """Parses the command line, runs the job and prints the first rows of its result."""
    known = jobs()
    parser = argparse.ArgumentParser(prog="phi_lakehouse", description="Run one lakehouse job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("source_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"phi_lakehouse {args.job}").getOrCreate()
    known[args.job](spark, args.source_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
