"""Value patterns used by the quality rules and the identifier finder."""

from __future__ import annotations

# Lower-case UUID text, 8-4-4-4-12 hex digits.
UUID_LOWER = r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"

# The same pattern as the gate rule writes it, with its own anchors.
UUID_LOWER_ANCHORED = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"

# Truncated postal code: one to three digits.
ZIP3 = r"[0-9]{1,3}"

# Shapes of person identifiers: social security number, a letter and 8 digits with an
# optional trailing letter (driver licence, passport), a UUID, a street address.
SSN = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
LICENCE_OR_PASSPORT = r"[A-Za-z][0-9]{8}[A-Za-z]?"
STREET_ADDRESS = r"[0-9]+ [\s\S]*"
IDENTIFIER_SHAPES = (SSN, LICENCE_OR_PASSPORT, UUID_LOWER, STREET_ADDRESS)

# Column names that name a person or one of their identifiers.
IDENTIFIER_NAMES = (
    "id",
    "ssn",
    "drivers",
    "passport",
    "prefix",
    "first",
    "middle",
    "last",
    "suffix",
    "maiden",
    "address",
    "lat",
    "lon",
    "birthdate",
    "deathdate",
)
