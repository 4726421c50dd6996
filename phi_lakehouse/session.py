"""Where a lakehouse lives, and the session settings its jobs rely on.

Jobs never name a folder themselves.  The root of the zones comes from the session setting
``spark.phi_lakehouse.root``; when that is unset it is a folder under the session's
``spark.sql.warehouse.dir``, the shared location Spark already uses for managed tables.
Checkpoints go under ``spark.checkpoint.dir`` when the cluster names one; only when it is
unset does the lakehouse pick a folder beside its own zones.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

ROOT_CONF = "spark.phi_lakehouse.root"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value if value else None


def warehouse_root(spark: SparkSession) -> str:
    """The base folder for lakehouse zones, from the session's settings."""
    root = _conf(spark, ROOT_CONF)
    if root:
        return root.rstrip("/")
    warehouse = _conf(spark, "spark.sql.warehouse.dir")
    if not warehouse:
        raise ValueError(f"set {ROOT_CONF} or spark.sql.warehouse.dir to a folder that all machines share")
    return warehouse.rstrip("/") + "/phi_lakehouse"


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for streaming and lineage checkpoints.

    Reads ``spark.checkpoint.dir``; if the session has none, uses a folder under the
    lakehouse root and makes it the checkpoint folder of ``DataFrame.checkpoint()`` too.
    """
    configured = _conf(spark, CHECKPOINT_CONF)
    if configured:
        return configured.rstrip("/")
    own = warehouse_root(spark) + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(own)
    return own


def new_run_id() -> str:
    """A sortable, unique id for one job run: UTC time plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def dataset_tag(source_dir: str) -> str:
    """A short, stable name for an input folder, so outputs of different inputs never mix."""
    norm = os.path.abspath(source_dir.rstrip("/")) if "://" not in source_dir else source_dir
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(norm.rstrip("/")) or "data"
    return f"{base}-{digest}"


@dataclass(frozen=True)
class Lakehouse:
    """Zone folders and catalog names of one lakehouse.

    ``root`` holds the raw, quarantine, silver, gold and log zones.  ``database`` is the
    catalog database that published tables are registered in.
    """

    root: str
    database: str = "phi_lakehouse"

    @staticmethod
    def for_source(spark: SparkSession, source_dir: str) -> "Lakehouse":
        """The lakehouse that holds everything derived from one input folder."""
        tag = dataset_tag(source_dir)
        db = "phi_" + "".join(ch if ch.isalnum() else "_" for ch in tag).lower()
        return Lakehouse(root=f"{warehouse_root(spark)}/{tag}", database=db)

    def path(self, zone: str, table: str) -> str:
        return f"{self.root}/{zone}/{table}"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    @property
    def quarantine_patients(self) -> str:
        return self.path("quarantine", "patients")

    @property
    def reports(self) -> str:
        return self.path("logs", "validation_reports")

    @property
    def erasure_log(self) -> str:
        return self.path("logs", "erasure_log")

    def versioned(self, zone: str, table: str, run_id: str) -> str:
        return f"{self.root}/{zone}/{table}__v/{run_id}"

    def ensure_database(self, spark: SparkSession) -> None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
