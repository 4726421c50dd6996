"""Original identifiers that survive in de-identified data, found by value and not by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from phi_lakehouse.functions.tokens import keyed_token
from phi_lakehouse.operators.deid import DATE_COLUMNS, IDENTIFIER_COLUMNS
from phi_lakehouse.operators.reuse import saved

IDENTIFIERS = ("id", *IDENTIFIER_COLUMNS, *DATE_COLUMNS)


def _cells(df: DataFrame, columns: Sequence[str], name: str, *others: str) -> DataFrame:
    """One row for every non-empty value of every column, beside the columns ``others``."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(f"`{c}`").alias("value")) for c in columns])
    return df.select(*others, F.inline(pairs)).where("value <> ''")


def leaked_identifiers(audited: DataFrame, raw: DataFrame, key: bytes, token: str = "id", identifiers: Sequence[str] = IDENTIFIERS) -> DataFrame:
    """Pairs of an audited text column and a raw identifier that share values.

    ``matching_rows`` counts audited rows whose value stands anywhere in the identifier column,
    ``own_rows`` those whose value stands there on a line of the same person: one whose id has the
    keyed token in the audited column ``token``.  Text is compared exactly; null and empty text
    match nothing.  Values are counted before they meet, so a frequent one is one row per column.
    Persons are compared only in columns that share values at all.
    """
    columns = [f.name for f in audited.schema if isinstance(f.dataType, StringType)]
    ours = _cells(audited, columns, "column_name").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    theirs = _cells(raw, identifiers, "identifier").distinct()
    pair = ["column_name", "identifier"]
    found = saved(ours.join(theirs, "value").groupBy(*pair).agg(F.sum("n").alias("matching_rows")))
    leaks = found.select(*pair).collect()
    if not leaks:
        return found.withColumn("own_rows", F.lit(0).cast("bigint"))
    leaking, leaked = (sorted(set(names)) for names in zip(*leaks))
    person = ["_token", "value"]
    tokens = audited.withColumn("_token", F.col(f"`{token}`"))
    our_own = _cells(tokens, leaking, "column_name", "_token").groupBy("column_name", *person).agg(F.count("*").alias("n"))
    their_own = _cells(raw.withColumn("_token", keyed_token("id", key)), leaked, "identifier", "_token").distinct()
    own = our_own.join(their_own, person).groupBy(*pair).agg(F.sum("n").alias("own_rows"))
    return found.join(own, pair, "left").select(*pair, "matching_rows", F.coalesce("own_rows", F.lit(0)).alias("own_rows"))
