"""Access-log audit jobs over the trail objects table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from phi_lakehouse.operators import audit as A
from phi_lakehouse.sources.raw import table_path
from phi_lakehouse.sources.trail import read_log_folder, read_trail_objects

AUDIT_DAY = _dt.date(2024, 1, 15)
RANGE_START = _dt.date(2024, 1, 1)
RANGE_END = _dt.date(2024, 12, 31)


def trail_objects(spark: SparkSession, source_dir: str, day: _dt.date | None = None) -> DataFrame:
    """The trail's log objects: the ``trail_files`` table, or else the gzipped JSON log files
    under the folder ``trail_files`` (only ``day``'s folders when a day is given)."""
    try:
        return read_trail_objects(spark, table_path(source_dir, "trail_files"))
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    return read_log_folder(spark, f"{source_dir.rstrip('/')}/trail_files", day)


def storage_access_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per storage record of every log object: time, action, bucket, principal."""
    return A.flatten_events(trail_objects(spark, source_dir))


def audit_status(spark: SparkSession, source_dir: str, day: _dt.date = AUDIT_DAY) -> DataFrame:
    """The trail verdict for one UTC day's folder."""
    return A.audit_status(trail_objects(spark, source_dir, day), day)


def latest_storage_events(spark: SparkSession, source_dir: str, day: _dt.date = AUDIT_DAY) -> DataFrame:
    """The ten latest storage events of one day's folder, oldest first."""
    return A.latest_events(A.flatten_events(A.day_objects(trail_objects(spark, source_dir, day), day)))


def audit_status_by_day(
    spark: SparkSession, source_dir: str, start: _dt.date = RANGE_START, end: _dt.date = RANGE_END
) -> DataFrame:
    """The trail verdict for every day of a range, days without a folder included."""
    return A.audit_status_by_day(trail_objects(spark, source_dir), start, end)


def access_by_principal_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Storage events per principal, action and the event's own UTC date."""
    return A.access_by_principal_day(A.flatten_events(trail_objects(spark, source_dir)))


def distinct_principals_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event date: events and estimated distinct principals and buckets."""
    return A.distinct_principals_approx(A.flatten_events(trail_objects(spark, source_dir)))


def identified_data_access(spark: SparkSession, source_dir: str) -> DataFrame:
    """Access to the zones that still hold direct identifiers, by principal and action."""
    return A.access_by_zone(trail_objects(spark, source_dir), ("raw", "quarantine"))


# DuckDB statements of what the audit jobs return, over the input tables registered as views
# under their own names.
_UTC_TS_TEXT = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"
_IS_STORAGE = "lambda x: x.eventSource = 's3.amazonaws.com'"

STORAGE_ACCESS_EVENTS_SQL = """
SELECT r.eventTime AS time, r.eventName AS event,
  coalesce(r.requestParameters.bucketName, '') AS bucket, coalesce(r.userIdentity.arn, '') AS principal
FROM (SELECT unnest(Records) AS r FROM trail_files WHERE object_key LIKE '%.json.gz')
WHERE r.eventSource = 's3.amazonaws.com'
"""

AUDIT_STATUS_SQL = f"""
SELECT DATE '2024-01-15' AS day, log_files, storage_events, storage_events > 0 AS active
FROM (
  SELECT CAST(count(*) AS BIGINT) AS log_files,
    CAST(coalesce(sum(len(list_filter(Records, {_IS_STORAGE}))), 0) AS BIGINT) AS storage_events
  FROM trail_files WHERE contains(object_key, '2024/01/15/') AND object_key LIKE '%.json.gz'
)
"""

LATEST_STORAGE_EVENTS_SQL = """
WITH ev AS (
  SELECT r.eventTime AS time, r.eventName AS event,
    coalesce(r.requestParameters.bucketName, '') AS bucket, coalesce(r.userIdentity.arn, '') AS principal
  FROM (SELECT unnest(Records) AS r FROM trail_files
        WHERE contains(object_key, '2024/01/15/') AND object_key LIKE '%.json.gz')
  WHERE r.eventSource = 's3.amazonaws.com'
), top AS (
  SELECT * FROM ev
  ORDER BY time DESC NULLS LAST, event ASC NULLS LAST, bucket ASC NULLS LAST, principal ASC NULLS LAST
  LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY time ASC NULLS FIRST, event DESC NULLS FIRST, bucket DESC NULLS FIRST,
                                        principal DESC NULLS FIRST) AS INTEGER) AS seq,
  time, event, bucket, principal
FROM top
"""

_OBJECT_DAYS = f"""
SELECT CAST(try_strptime(regexp_extract(object_key, '/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 1), '%Y/%m/%d') AS DATE) AS day,
  object_key LIKE '%.json.gz' AS is_log,
  coalesce(len(list_filter(Records, {_IS_STORAGE})), 0) AS n
FROM trail_files
"""

AUDIT_STATUS_BY_DAY_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)
), o AS ({_OBJECT_DAYS}),
agg AS (SELECT day, count(*) AS f, sum(n) AS e FROM o WHERE is_log AND day IS NOT NULL GROUP BY day)
SELECT days.day, CAST(coalesce(f, 0) AS BIGINT) AS log_files, CAST(coalesce(e, 0) AS BIGINT) AS storage_events,
  coalesce(e, 0) > 0 AS active
FROM days LEFT JOIN agg ON days.day = agg.day
"""

AUDIT_STATUS_STREAM_SQL = f"""
WITH o AS ({_OBJECT_DAYS})
SELECT day, CAST(count(*) FILTER (WHERE is_log) AS BIGINT) AS log_files,
  CAST(coalesce(sum(n) FILTER (WHERE is_log), 0) AS BIGINT) AS storage_events,
  coalesce(sum(n) FILTER (WHERE is_log), 0) > 0 AS active
FROM o WHERE day IS NOT NULL GROUP BY day
"""

ACCESS_BY_PRINCIPAL_DAY_SQL = f"""
WITH ev AS ({STORAGE_ACCESS_EVENTS_SQL}),
dated AS (
  SELECT CAST(CASE WHEN regexp_full_match(time, '{_UTC_TS_TEXT}') THEN try_strptime(time, '%Y-%m-%dT%H:%M:%SZ') END AS DATE)
    AS event_date, principal, event
  FROM ev
)
SELECT event_date, principal, event, CAST(count(*) AS BIGINT) AS events
FROM dated WHERE event_date IS NOT NULL GROUP BY event_date, principal, event
"""


IDENTIFIED_DATA_ACCESS_SQL = f"""
WITH r AS (
  SELECT split_part(r.requestParameters.key, '/', 1) AS zone, coalesce(r.userIdentity.arn, '') AS principal, r.eventName AS event,
    r.eventID AS id, coalesce(r.errorCode = 'AccessDenied', false) AS refused,
    CASE WHEN regexp_full_match(r.eventTime, '{_UTC_TS_TEXT}') THEN try_strptime(r.eventTime, '%Y-%m-%dT%H:%M:%SZ') END AS t
  FROM (SELECT unnest(Records) AS r FROM trail_files WHERE object_key LIKE '%.json.gz')
  WHERE r.eventSource = 's3.amazonaws.com' AND (r.requestParameters.key LIKE 'raw/%' OR r.requestParameters.key LIKE 'quarantine/%')
)
SELECT zone, principal, event, count(DISTINCT id) + count(*) FILTER (WHERE id IS NULL) AS events,
  count(DISTINCT id) FILTER (WHERE refused) + count(*) FILTER (WHERE refused AND id IS NULL) AS denied,
  min(t) AS first_time, max(t) AS last_time
FROM r GROUP BY zone, principal, event
"""
