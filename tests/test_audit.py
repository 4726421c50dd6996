"""Access-log audit over gzipped JSON log folders and the objects table."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

from phi_lakehouse.operators import audit as A
from phi_lakehouse.sources.trail import TRAIL_OBJECT_SCHEMA, read_log_folder


def _record(time, name="GetObject", source="s3.amazonaws.com", bucket="b1", arn="arn:role/r"):
    r = {"eventTime": time, "eventName": name, "eventSource": source}
    if bucket is not None:
        r["requestParameters"] = {"bucketName": bucket}
    if arn is not None:
        r["userIdentity"] = {"arn": arn}
    return r


def _write_logs(root: str) -> None:
    # Made-up access-log documents for the test.
    day = os.path.join(root, "AWSLogs", "000000000000", "CloudTrail", "us-east-1", "2024", "01", "15")
    os.makedirs(day)
    with gzip.open(os.path.join(day, "a.json.gz"), "wt") as f:
        json.dump({"Records": [_record("2024-01-15T10:00:00Z"), _record("2024-01-15T11:00:00Z", bucket=None, arn=None),
                               _record("2024-01-15T12:00:00Z", source="sts.amazonaws.com")]}, f)
    with gzip.open(os.path.join(day, "b.json.gz"), "wt") as f:
        json.dump({"Records": []}, f)
    with open(os.path.join(day, "notes.txt"), "w") as f:
        f.write("not a log")


def test_log_folder_reader_skips_non_logs_and_flattens(spark, scratch):
    _write_logs(scratch)
    objects = read_log_folder(spark, scratch)
    assert objects.count() == 2
    events = sorted(tuple(r) for r in A.flatten_events(objects).collect())
    assert events == [("2024-01-15T10:00:00Z", "GetObject", "b1", "arn:role/r"), ("2024-01-15T11:00:00Z", "GetObject", "", "")]
    status = A.audit_status(objects, dt.date(2024, 1, 15)).first()
    assert (status["log_files"], status["storage_events"], status["active"]) == (2, 2, True)


def test_missing_day_folder_is_inactive_not_an_error(spark, scratch):
    _write_logs(scratch)
    objects = read_log_folder(spark, scratch, dt.date(2024, 3, 1))
    status = A.audit_status(objects, dt.date(2024, 3, 1)).first()
    assert (status["log_files"], status["storage_events"], status["active"]) == (0, 0, False)


def objects_table(spark, rows):
    return spark.createDataFrame(rows, TRAIL_OBJECT_SCHEMA)


def test_null_records_and_null_fields_are_tolerated(spark):
    def rec(**fields):
        empty = dict(eventVersion=None, eventTime=None, eventSource="s3.amazonaws.com", eventName=None, awsRegion=None,
                     sourceIPAddress=None, userAgent=None, userIdentity=None, requestParameters=None, errorCode=None,
                     eventID=None)
        return {**empty, **fields}

    rows = [
        ("AWSLogs/1/CloudTrail/r/2024/01/15/x.json.gz", [rec(), rec(eventTime="2024-01-15T00:00:00Z")]),
        ("AWSLogs/1/CloudTrail/r/2024/01/15/y.json.gz", None),
        ("AWSLogs/1/CloudTrail/r/2024/01/15/z.json.gz.tmp", [rec()]),
    ]
    objects = objects_table(spark, rows)
    events = A.flatten_events(objects).collect()
    assert len(events) == 2 and all(e["bucket"] == "" and e["principal"] == "" for e in events)
    status = A.audit_status(objects, dt.date(2024, 1, 15)).first()
    assert (status["log_files"], status["storage_events"]) == (2, 2)
    by_day = {r["day"]: r for r in A.audit_status_by_day(objects, dt.date(2024, 1, 14), dt.date(2024, 1, 16)).collect()}
    assert by_day[dt.date(2024, 1, 15)]["storage_events"] == 2 and by_day[dt.date(2024, 1, 14)]["active"] is False


def test_latest_events_are_the_newest_listed_oldest_first(spark):
    rows = [(f"2024-01-15T{h:02d}:00:00Z", "GetObject", "b", "p") for h in range(15)] + [(None, "GetObject", "b", "p")]
    events = spark.createDataFrame(rows, "time string, event string, bucket string, principal string")
    got = A.latest_events(events).collect()
    assert [r["seq"] for r in got] == list(range(1, 11))
    assert got[0]["time"] == "2024-01-15T05:00:00Z" and got[-1]["time"] == "2024-01-15T14:00:00Z"


def test_events_are_dated_by_their_own_time(spark):
    rows = [("2024-01-15T23:59:59Z", "GetObject", "b", "p"), ("2024-01-16T00:00:00Z", "GetObject", "b", "p"),
            ("junk", "GetObject", "b", "p"), (None, None, "", "")]
    events = spark.createDataFrame(rows, "time string, event string, bucket string, principal string")
    got = sorted((str(r["event_date"]), r["events"]) for r in A.access_by_principal_day(events).collect())
    assert got == [("2024-01-15", 1), ("2024-01-16", 1)]


def test_audit_jobs_read_log_folders_like_the_objects_table(spark, scratch):
    from phi_lakehouse.plans import audit as jobs

    from helpers import data_dir

    # Write the trail objects of the smallest sample as gzipped JSON log files.
    source = data_dir("sf0.001")
    folder = scratch + "/logs"
    for row in spark.read.parquet(source + "/trail_files.parquet").collect():
        path = os.path.join(folder, "trail_files", row["object_key"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        records = None if row["Records"] is None else [r.asDict(recursive=True) for r in row["Records"]]
        if path.endswith(".gz"):
            with gzip.open(path, "wt") as f:
                json.dump({"Records": records}, f)
        else:
            with open(path, "w") as f:
                json.dump({"Records": records}, f)
    day = dt.date(2024, 1, 15)
    from_table = jobs.audit_status(spark, source, day).first()
    from_files = jobs.audit_status(spark, folder, day).first()
    assert tuple(from_table) == tuple(from_files)
    events_table = sorted(map(tuple, jobs.storage_access_events(spark, source).collect()), key=str)
    events_files = sorted(map(tuple, jobs.storage_access_events(spark, folder).collect()), key=str)
    assert events_table == events_files
