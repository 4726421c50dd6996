"""Sources and sinks: raw extracts, access logs, published tables."""

from phi_lakehouse.sources.raw import (
    ENCOUNTER_FIELDS,
    OVERFLOW_FIELDS,
    PATIENT_FIELDS,
    read_csv_with_overflow,
    read_encounter_extract,
    read_input,
    read_patient_extract,
    table_path,
)

__all__ = [
    "ENCOUNTER_FIELDS",
    "OVERFLOW_FIELDS",
    "PATIENT_FIELDS",
    "read_csv_with_overflow",
    "read_encounter_extract",
    "read_input",
    "read_patient_extract",
    "table_path",
]
