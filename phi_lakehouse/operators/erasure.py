"""Subject erasure.

Requests name subjects by patient id as a requester typed it.  ``requested_subjects``
normalizes them once (white space trimmed, lower-cased, NULLs dropped, repeats collapsed);
every erasure is then an anti-join against that set, so a repeated request removes nothing
more and applying the same requests twice is a no-op.  Rows with a NULL key never match and
stay, unlike a ``!=`` filter, which would drop them.

``erase_containing`` covers raw lines where a subject's id was fused into another field: it
removes every line in which any field contains a requested value.  It does this with equi-
joins only: subjects are looked up by their first 32 characters (shorter ones by 16, 8, 4, 2 or
1), and each field is cut once into pieces of the lengths that occur.  Where a piece is found,
the whole subject is compared.  No line is compared with every request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUBJECT = "subject"

# Lengths of the beginnings that subjects are looked up by, longest first.
SEED_LENGTHS = (32, 16, 8, 4, 2, 1)


def normalized_subject(c: str | Column) -> Column:
    """A typed patient id with surrounding white space removed, lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"\A\s+|\s+\z", ""))


def requested_subjects(requests: DataFrame, column: str = "patient_id") -> DataFrame:
    """Distinct normalized subjects of the requests; NULL ids erase nobody."""
    return (
        requests.where(F.col(column).isNotNull())
        .select(normalized_subject(column).alias(SUBJECT))
        .distinct()
    )


def erase_by_key(df: DataFrame, subjects: DataFrame, key: str | Column) -> DataFrame:
    """Rows of ``df`` whose key, lower-cased, is not a requested subject; NULL keys stay."""
    col = F.col(key) if isinstance(key, str) else key
    tagged = df.withColumn("_erasure_key", F.lower(col))
    kept = tagged.join(subjects, tagged["_erasure_key"] == subjects[SUBJECT], "left_anti")
    return kept.drop("_erasure_key")


def matched_by_key(df: DataFrame, subjects: DataFrame, key: str | Column) -> DataFrame:
    """Rows of ``df`` whose key, lower-cased, is a requested subject."""
    col = F.col(key) if isinstance(key, str) else key
    tagged = df.withColumn("_erasure_key", F.lower(col))
    return tagged.join(subjects, tagged["_erasure_key"] == subjects[SUBJECT], "left_semi").drop("_erasure_key")


def _seed_length(subject: Column) -> Column:
    """How long a beginning of the subject is looked up; NULL for an empty subject."""
    return F.coalesce(*[F.when(F.length(subject) >= n, n) for n in SEED_LENGTHS])


def erase_containing(df: DataFrame, subjects: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` in which no field, lower-cased, contains a requested subject.

    A fused line hides the second record's id inside another field; matching substrings
    catches it.  Lines are told apart by a digest of their fields, since equal lines share the
    same fate, so the result does not depend on how or how often ``df`` is computed.
    """
    cols = list(columns or df.columns)
    length = _seed_length(F.col(SUBJECT))
    seeded = subjects.select(SUBJECT, F.col(SUBJECT).substr(F.lit(1), length).alias("_seed")).where("_seed is not null")
    lengths = [r[0] for r in subjects.select(length.alias("n")).where("n is not null").distinct().collect()]
    if not lengths:
        return df
    digest = F.sha2(F.to_json(F.struct(*cols)), 256)
    value = F.col("_value")
    fields = df.select(
        digest.alias("_digest"), F.explode(F.array(*[F.lower(F.col(c).cast("string")) for c in cols])).alias("_value")
    ).where(F.length(value) >= min(lengths))
    pieces = [
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(value) - n + 1, F.lit(1))), lambda start: value.substr(start, F.lit(n))
        )
        for n in lengths
    ]
    found = fields.select("_digest", "_value", F.explode(F.array_distinct(F.concat(*pieces))).alias("_piece"))
    named = (F.col("_piece") == F.col("_seed")) & F.contains(value, F.col(SUBJECT))
    hits = found.join(seeded, named, "left_semi").select("_digest").distinct()
    return df.join(hits, digest == F.col("_digest"), "left_anti")
