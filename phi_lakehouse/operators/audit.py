"""Storage access-log audit.

Log objects are filtered by name before anything is unnested, and per-object counts use
``size(filter(Records, …))`` so that status jobs never explode records they only count.
Record fields may be NULL anywhere; a missing bucket or principal becomes ``''`` while a
missing time or action stays NULL.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phi_lakehouse.functions.parsing import strict_utc_timestamp, utc_date
from phi_lakehouse.sources.trail import LOG_SUFFIX, day_folder

STORAGE_SOURCE = "s3.amazonaws.com"
EVENT_COLUMNS = ("time", "event", "bucket", "principal")
FOLDER_DAY = r"(?:\A|/)([0-9]{4})/([0-9]{2})/([0-9]{2})/"


def is_log_object(key: str | Column = "object_key") -> Column:
    """Whether an object is a log file (``*.json.gz``), not a partial upload or a note."""
    col = F.col(key) if isinstance(key, str) else key
    return col.endswith(LOG_SUFFIX)


def _is_storage(record: Column) -> Column:
    return F.coalesce(record["eventSource"] == F.lit(STORAGE_SOURCE), F.lit(False))


def storage_record_count(records: str | Column = "Records") -> Column:
    """Number of storage records in an object's list; 0 for an empty or NULL list."""
    col = F.col(records) if isinstance(records, str) else records
    return F.coalesce(F.size(F.filter(col, _is_storage)), F.lit(0)).cast("bigint")


def flatten_events(objects: DataFrame) -> DataFrame:
    """One row per storage record of a log object: time, event, bucket, principal."""
    logs = objects.where(is_log_object())
    records = logs.select(F.explode(F.filter("Records", _is_storage)).alias("r"))
    return records.select(
        F.col("r.eventTime").alias("time"),
        F.col("r.eventName").alias("event"),
        F.coalesce(F.col("r.requestParameters.bucketName"), F.lit("")).alias("bucket"),
        F.coalesce(F.col("r.userIdentity.arn"), F.lit("")).alias("principal"),
    )


def day_objects(objects: DataFrame, day: _dt.date) -> DataFrame:
    """Log objects delivered in ``day``'s folder."""
    return objects.where(F.col("object_key").contains(day_folder(day)) & is_log_object())


def audit_status(objects: DataFrame, day: _dt.date) -> DataFrame:
    """One row: the day's log files, storage events in them, and whether the trail is active."""
    stats = day_objects(objects, day).agg(
        F.count(F.lit(1)).alias("log_files"),
        F.coalesce(F.sum(storage_record_count()), F.lit(0)).cast("bigint").alias("storage_events"),
    )
    return stats.select(
        F.lit(day).alias("day"), "log_files", "storage_events", (F.col("storage_events") > 0).alias("active")
    )


def folder_day(key: str | Column = "object_key") -> Column:
    """The delivery day encoded in an object's ``/yyyy/MM/dd/`` folder, or NULL."""
    col = F.col(key) if isinstance(key, str) else key
    text = F.concat_ws(
        "-",
        F.regexp_extract(col, FOLDER_DAY, 1),
        F.regexp_extract(col, FOLDER_DAY, 2),
        F.regexp_extract(col, FOLDER_DAY, 3),
    )
    return F.try_to_date(text, "yyyy-MM-dd")


def status_by_folder_day(objects: DataFrame) -> DataFrame:
    """Per folder day with log objects: files, storage events."""
    logs = objects.where(is_log_object()).select(folder_day().alias("day"), storage_record_count().alias("n"))
    return logs.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("log_files"), F.sum("n").cast("bigint").alias("storage_events")
    )


def calendar(spark, start: _dt.date, end: _dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("day")
    )


def audit_status_by_day(objects: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """One row per calendar day in the range; days without a folder give 0, 0, inactive."""
    per_day = status_by_folder_day(objects.where(F.col("object_key").rlike(FOLDER_DAY))).where(
        F.col("day").between(F.lit(start), F.lit(end))
    )
    days = calendar(objects.sparkSession, start, end)
    joined = days.join(per_day, "day", "left")
    files = F.coalesce(F.col("log_files"), F.lit(0)).cast("bigint")
    events = F.coalesce(F.col("storage_events"), F.lit(0)).cast("bigint")
    return joined.select("day", files.alias("log_files"), events.alias("storage_events"), (events > 0).alias("active"))


def latest_events(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest events (time descending, ties by event, bucket, principal), oldest first.

    ``orderBy().limit()`` plans as a bounded top-k per partition, so only ``n`` rows per task
    move; ``seq`` 1 is the earliest of those kept.
    """
    order = [
        F.col("time").desc_nulls_last(),
        F.col("event").asc_nulls_last(),
        F.col("bucket").asc_nulls_last(),
        F.col("principal").asc_nulls_last(),
    ]
    top = events.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    ranked = top.select("*", F.row_number().over(w).alias("_rank"), F.count(F.lit(1)).over(Window.partitionBy()).alias("_kept"))
    return ranked.select((F.col("_kept") - F.col("_rank") + 1).cast("int").alias("seq"), *EVENT_COLUMNS).orderBy("seq")


def dated_events(events: DataFrame) -> DataFrame:
    """Events with the UTC date of their own time; unreadable or missing times are dropped."""
    return events.select("*", utc_date(strict_utc_timestamp("time")).alias("event_date")).where(
        F.col("event_date").isNotNull()
    )


def access_by_principal_day(events: DataFrame) -> DataFrame:
    """Storage events per (event date, principal, action)."""
    return dated_events(events).groupBy("event_date", "principal", "event").agg(F.count(F.lit(1)).alias("events"))


def distinct_principals_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per event date: exact events and HyperLogLog estimates of distinct principals and buckets."""
    dated = dated_events(events)
    return dated.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct(_non_empty("principal"), rsd).alias("principals"),
        F.approx_count_distinct(_non_empty("bucket"), rsd).alias("buckets"),
    )


def access_by_zone(objects: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Who touched each of the storage zones, how, how often and when, and how often in vain.

    A zone is the first folder of the object that a storage record names, in any bucket.  Records
    that were delivered repeatedly count once by their id, those without an id each.  Times that
    are not UTC timestamps are ignored.
    """
    records = storage_events(objects).select(
        F.regexp_extract("requestParameters.key", r"\A([^/]*)/", 1).alias("zone"),
        F.coalesce("userIdentity.arn", F.lit("")).alias("principal"), F.col("eventName").alias("event"), "eventID",
        F.coalesce(F.col("errorCode") == "AccessDenied", F.lit(False)).alias("refused"), strict_utc_timestamp("eventTime").alias("time"),
    ).where(F.col("zone").isin(*zones))
    # First one row per id, so that a principal with most of the records is spread.
    group = ["zone", "principal", "event"]
    without = F.col("eventID").isNull()
    each = records.groupBy(*group, "eventID").agg(
        F.count("*").alias("rows"), F.count_if("refused").alias("refusals"), F.min("time").alias("first"), F.max("time").alias("last")
    )
    return each.groupBy(*group).agg(
        F.sum(F.when(without, F.col("rows")).otherwise(1)).alias("events"),
        F.sum(F.when(without, F.col("refusals")).otherwise(F.least("refusals", F.lit(1)))).alias("denied"),
        F.min("first").alias("first_time"), F.max("last").alias("last_time"),
    )


def _non_empty(c: str) -> Column:
    return F.when(F.col(c) != F.lit(""), F.col(c))


def storage_events(objects: DataFrame, source: str = STORAGE_SOURCE) -> DataFrame:
    """The raw records of log objects whose ``eventSource`` is ``source``, one row each."""
    logs = objects.where(is_log_object())

    def keep(record: Column) -> Column:
        return F.coalesce(record["eventSource"] == F.lit(source), F.lit(False))

    return logs.select(F.explode(F.filter("Records", keep)).alias("record")).select("record.*")
