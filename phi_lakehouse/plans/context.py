"""What one job run needs: its session, input folder, lakehouse, key and clock."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phi_lakehouse.functions.tokens import load_or_create_key
from phi_lakehouse.session import Lakehouse, new_run_id, warehouse_root
from phi_lakehouse.sources.raw import read_input
from phi_lakehouse.sources.sinks import publish_version

KEY_CONF = "spark.phi_lakehouse.tokenKey"

# Keys already read in this process, by application and key file.
_KEY_CACHE: dict[tuple[str, str], bytes] = {}


def tokenization_key(spark: SparkSession) -> bytes:
    """The lakehouse's tokenization key.

    Taken from the session setting ``spark.phi_lakehouse.tokenKey`` (hex) when present;
    otherwise the key file kept in the lakehouse's ``_keys`` folder, created on first use.
    """
    configured = spark.conf.get(KEY_CONF, None)
    if configured:
        return bytes.fromhex(configured)
    path = warehouse_root(spark) + "/_keys/token_key"
    cache_key = (spark.sparkContext.applicationId, path)
    if cache_key not in _KEY_CACHE:
        _KEY_CACHE[cache_key] = load_or_create_key(spark, path)
    return _KEY_CACHE[cache_key]


@dataclass
class JobContext:
    """One run: where inputs come from, where outputs go, its key and its clock."""

    spark: SparkSession
    source_dir: str
    lakehouse: Lakehouse
    key: bytes | None = None
    run_id: str = field(default_factory=new_run_id)
    run_time: _dt.datetime = field(default_factory=lambda: _dt.datetime.now(_dt.timezone.utc))

    @staticmethod
    def open(spark: SparkSession, source_dir: str, keyed: bool = True) -> "JobContext":
        lakehouse = Lakehouse.for_source(spark, source_dir)
        return JobContext(spark, source_dir, lakehouse, tokenization_key(spark) if keyed else None)

    def read(self, name: str) -> DataFrame:
        return read_input(self.spark, self.source_dir, name)

    @property
    def run_ts(self) -> Column:
        """The run's time as a timestamp literal, equal on every row the run writes."""
        return F.lit(self.run_time).cast("timestamp")

    @property
    def run_stamp(self) -> str:
        """The run's UTC time as ``yyyyMMdd_HHmmss``."""
        return self.run_time.strftime("%Y%m%d_%H%M%S")

    def publish(self, df: DataFrame, zone: str, table: str, check=None) -> DataFrame:
        """Writes ``df`` as a new version of ``zone/table`` and points the catalog table at it.

        Every run writes its own folder, so a reader never sees a half-replaced table and a
        failed run leaves the previous version published.  Returns the published table.
        """
        self.lakehouse.ensure_database(self.spark)
        name = self.lakehouse.table(table)
        publish_version(self.spark, df, name, self.lakehouse.versioned(zone, table, self.run_id), check)
        return self.spark.table(name)

    def require_key(self) -> bytes:
        if self.key is None:
            self.key = tokenization_key(self.spark)
        return self.key
