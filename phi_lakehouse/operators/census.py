"""Daily census: patients in care on each day, and how many came and left.

A stay adds only the days that no earlier stay of its patient covers, as one range.  Each range
then counts as one patient more on its first day and one fewer after its last, so a stay of many
years costs two rows, not one for each of its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phi_lakehouse.functions.parsing import utc_day_number
from phi_lakehouse.operators.episodes import stays
from phi_lakehouse.operators.sequence import running_max


def daily_census(enc: DataFrame) -> DataFrame:
    """One row per UTC day that a stay touches: patients present, admitted and discharged.

    Every patient counts once a day, however many stays or repeated rows they have.  Encounters
    without a patient or a readable start are left out; one without a later stop ends as it starts.
    """
    spans = stays(enc).select(
        "patient", utc_day_number("start_ts").alias("first_day"), utc_day_number("end_ts").alias("last_day")
    ).distinct()
    covered = running_max(spans, "patient", ["first_day", "last_day"], "last_day", "covered")
    added = covered.select(F.greatest("first_day", F.col("covered") + 1).alias("first_day"), "last_day").where("first_day <= last_day")
    change = lambda day, n: F.struct(day.alias("day"), F.lit(n).alias("change"))
    changes = added.select(F.inline(F.array(change(F.col("first_day"), 1), change(F.col("last_day") + 1, -1))))
    move = lambda day, comes: F.struct(F.col(day).alias("day"), F.lit(comes).alias("comes"))
    moves = spans.select("patient", F.inline(F.array(move("first_day", True), move("last_day", False)))).distinct()
    by_day = (
        changes.groupBy("day").agg(F.sum("change").alias("change"), F.lit(0).alias("admitted"), F.lit(0).alias("discharged"))
        .union(moves.groupBy("day").agg(F.lit(0), F.count_if("comes"), F.count_if(~F.col("comes"))))
        .groupBy("day").agg(*[F.sum(c).alias(c) for c in ("change", "admitted", "discharged")])
    )
    # At most one row per calendar day is left, so one task can add them up.
    in_order = Window.orderBy("day")
    levels = by_day.select(
        "day", "admitted", "discharged", F.sum("change").over(in_order).alias("patients"), F.lead("day").over(in_order).alias("next_day")
    ).where("patients > 0")
    each = levels.select("*", F.explode(F.sequence("day", F.col("next_day") - 1)).alias("on"))
    moved = lambda c: F.when(F.col("on") == F.col("day"), F.col(c)).otherwise(0).cast("bigint").alias(c)
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.col("on").cast("int"))
    return each.select(date.alias("day"), F.col("patients").cast("bigint").alias("patients"), moved("admitted"), moved("discharged"))
