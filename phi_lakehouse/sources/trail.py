"""Readers for storage access-log objects.

The trail delivers one gzipped JSON document per object under day folders
``…/yyyy/MM/dd/<name>.json.gz``, each holding a ``Records`` array.  Logs are read with an
explicit schema so that no inference pass runs over the whole trail and a field that is
absent from every record of a day still has a type.  A table copy with one row per object
(``object_key``, ``Records``) is read the same way.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_S = StringType()

# Fields of one access-log record, all nullable text.
RECORD_SCHEMA = StructType(
    [
        StructField("eventVersion", _S),
        StructField("eventTime", _S),
        StructField("eventSource", _S),
        StructField("eventName", _S),
        StructField("awsRegion", _S),
        StructField("sourceIPAddress", _S),
        StructField("userAgent", _S),
        StructField("userIdentity", StructType([StructField("type", _S), StructField("arn", _S)])),
        StructField("requestParameters", StructType([StructField("bucketName", _S), StructField("key", _S)])),
        StructField("errorCode", _S),
        StructField("eventID", _S),
    ]
)

LOG_DOCUMENT_SCHEMA = StructType([StructField("Records", ArrayType(RECORD_SCHEMA))])
TRAIL_OBJECT_SCHEMA = StructType([StructField("object_key", _S), StructField("Records", ArrayType(RECORD_SCHEMA))])

LOG_SUFFIX = ".json.gz"


def day_folder(day: _dt.date) -> str:
    """The ``yyyy/MM/dd/`` folder fragment of a UTC day."""
    return f"{day.year:04d}/{day.month:02d}/{day.day:02d}/"


def read_trail_objects(spark: SparkSession, path: str) -> DataFrame:
    """A table of trail objects, one row per object: ``object_key`` and its ``Records``."""
    return spark.read.schema(TRAIL_OBJECT_SCHEMA).parquet(path)


def read_log_folder(spark: SparkSession, root: str, day: _dt.date | None = None) -> DataFrame:
    """Reads gzipped JSON log files under ``root`` as trail objects.

    With ``day`` only files in that day's folders (``…/yyyy/MM/dd/``, however deep they lie)
    are read; the condition is on the file's path, so Spark leaves the others out of the scan.  Only ``*.json.gz`` files are read, so partial
    uploads and notes in the same folders are skipped.  A missing day folder yields an empty
    table instead of an error.
    """
    reader = (
        spark.read.schema(LOG_DOCUMENT_SCHEMA)
        .option("multiLine", True)
        .option("pathGlobFilter", "*" + LOG_SUFFIX)
        .option("recursiveFileLookup", True)
        .option("ignoreMissingFiles", True)
    )
    try:
        docs = reader.json(root)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], TRAIL_OBJECT_SCHEMA)
        raise
    if day:
        docs = docs.where(F.col("_metadata.file_path").contains("/" + day_folder(day)))
    return docs.select(F.col("_metadata.file_path").alias("object_key"), "Records")
