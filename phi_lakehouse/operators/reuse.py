"""Intermediate results that several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phi_lakehouse.session import checkpoint_root


def saved(rows: DataFrame) -> DataFrame:
    """The same rows, written once to the session's checkpoint folder.

    What follows reads the files, so it sees the same rows however often it runs, also after
    an executor is lost.
    """
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(rows: DataFrame, at_most: int) -> DataFrame:
    """``rows`` with a hint to broadcast them if they are ``at_most`` so many, else as they are.

    ``rows`` should be cheap to count, as saved rows are.
    """
    return F.broadcast(rows) if rows.limit(at_most + 1).count() <= at_most else rows
