"""Ingestion repair and quarantine.

A line is malformed when any overflow column holds a value.  The split happens on the raw
text, before any type repair, so quarantine keeps the spilled text intact.  Both sides are
plain filters over one scan and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phi_lakehouse.functions.patterns import UUID_LOWER
from phi_lakehouse.sources.raw import FIELD_COUNT, OVERFLOW_FIELDS, PATIENT_FIELDS, malformed_by_count

QUARANTINE_REASON = "malformed_row_extra_fields"


def malformed_predicate(overflow: Sequence[str] = OVERFLOW_FIELDS) -> Column:
    """True when any overflow column is non-null; never NULL itself."""
    if not overflow:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in overflow])


def split_malformed(df: DataFrame, overflow: Sequence[str] = OVERFLOW_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Returns ``(clean, malformed)``; every row is in exactly one of them.

    Only overflow columns present in ``df`` are used; with none, every row is clean.
    """
    present = [c for c in overflow if c in df.columns]
    bad = malformed_predicate(present)
    return df.where(~bad), df.where(bad)


def split_malformed_strict(df: DataFrame, expected: int) -> tuple[DataFrame, DataFrame]:
    """Like ``split_malformed`` for lines read with ``read_csv_strict``: a line is malformed
    when it does not have exactly ``expected`` fields, so short lines are caught too.  The
    field count column is dropped from both sides."""
    bad = malformed_by_count(expected)
    return df.where(~bad).drop(FIELD_COUNT), df.where(bad).drop(FIELD_COUNT)


def recover_fused(lines: DataFrame) -> DataFrame:
    """The complete second record of every fused line: the 28 named fields, unchanged.

    Where a line break was lost, the ninth field ends with the second record's id, and its other
    27 fields follow.  Lines that are well-formed or hold no such id give no row; repeats stay.
    The first record lost fields and is not recovered.
    """
    fields = PATIENT_FIELDS + OVERFLOW_FIELDS
    joint = fields[len(fields) - len(PATIENT_FIELDS)]
    whole = lines.where(malformed_predicate() & F.col(joint).rlike(rf"(?:{UUID_LOWER})\z"))
    rest = fields[len(fields) - len(PATIENT_FIELDS) + 1 :]
    return whole.select(F.right(joint, F.lit(36)).alias("id"), *[F.col(old).alias(new) for old, new in zip(rest, PATIENT_FIELDS[1:])])


def stamp_quarantine(bad: DataFrame, run_ts: Column | None = None, reason: str = QUARANTINE_REASON) -> DataFrame:
    """Adds ``quarantine_reason`` and ``quarantine_ts`` (one time for the whole run)."""
    ts = run_ts if run_ts is not None else F.current_timestamp()
    return bad.select("*", F.lit(reason).alias("quarantine_reason"), ts.cast("timestamp").alias("quarantine_ts"))


def drop_overflow(clean: DataFrame, overflow: Sequence[str] = OVERFLOW_FIELDS) -> DataFrame:
    """Removes the overflow columns, which are empty on clean rows."""
    return clean.drop(*[c for c in overflow if c in clean.columns])
