"""Episodes of care: overlapping encounters merged into continuous stretches.

An encounter opens an episode if it starts after the latest end of all earlier ones of its
patient.  That latest end is a running maximum, not the end of the row before, since a long stay
can cover many short ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phi_lakehouse.functions.parsing import is_blank, utc_calendar_days_between
from phi_lakehouse.operators.readmission import READMISSION_DAYS, flag_readmission, parse_encounters
from phi_lakehouse.operators.sequence import running_max


def stays(enc: DataFrame) -> DataFrame:
    """Distinct encounters with patient, start and end.

    Rows without a patient or a readable start are left out.  An encounter whose stop is missing,
    unreadable or before its start ends as it starts.
    """
    known = parse_encounters(enc).where(~is_blank("patient") & F.col("start_ts").isNotNull())
    end = F.when(F.col("stop_ts") > F.col("start_ts"), F.col("stop_ts")).otherwise(F.col("start_ts"))
    return known.select("encounter_id", "patient", "start_ts", end.alias("end_ts")).distinct()


def care_episodes(enc: DataFrame, within: int = READMISSION_DAYS) -> DataFrame:
    """One row per episode: patient, start, end, encounters, days since the episode before and
    whether that makes it a readmission.

    Encounters that share a moment, directly or through others, are one episode.  Repeated rows
    and the order of rows don't matter.
    """
    before = running_max(stays(enc), "patient", ["start_ts", "end_ts", "encounter_id"], "end_ts", "covered")
    opens = F.col("covered").isNull() | (F.col("start_ts") > F.col("covered"))
    opened = before.withColumn("opened", F.when(opens, F.col("start_ts")))
    told = running_max(opened, "patient", ["start_ts", "end_ts", "encounter_id"], "opened", "episode_start", inclusive=True)
    # Encounters are made distinct before they are counted, so that no task holds a long episode.
    each = told.groupBy("patient", "episode_start", "encounter_id").agg(
        F.max("end_ts").alias("end_ts"), F.max(F.when(F.col("opened").isNotNull(), F.col("covered"))).alias("covered")
    )
    episodes = each.groupBy("patient", "episode_start").agg(
        F.max("end_ts").alias("episode_end"), F.count("encounter_id").alias("encounters"), F.max("covered").alias("before")
    )
    days = utc_calendar_days_between("episode_start", "before")
    return episodes.select(
        "patient", "episode_start", "episode_end", "encounters", days.alias("days_since_last"), flag_readmission(days, within).alias("is_readmission")
    )
