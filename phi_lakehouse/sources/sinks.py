"""Writers for the lakehouse zones.

* ``append_if_any``    append-only zones (quarantine, logs); writes nothing for no rows.
* ``register_table``   points a catalog table at a folder, so readers use names.
* ``publish_version``  writes a new version folder, checks it, then repoints the catalog
  table in one metadata operation; readers see the old or the new data, never a mix, and a
  failed check leaves the old version in place.
* ``switch_tables``    repoints several tables at new versions, or none of them.
* ``set_properties``   records table properties on a catalog table.

Nothing here overwrites or deletes files: a full refresh is a new version folder plus a
catalog repoint, and old versions are left for a retention process.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote(path: str) -> str:
    return path.replace("'", "\\'")


def append_if_any(df: DataFrame, path: str) -> bool:
    """Appends ``df`` to the folder when it has rows; earlier runs' rows stay."""
    if df.isEmpty():
        return False
    df.write.mode("append").parquet(path)
    return True


def register_table(spark: SparkSession, name: str, path: str, table_format: str = "parquet") -> None:
    """Registers (or repoints) an external catalog table at ``path``.

    The table's columns are those of the files, so nothing in them stays out of sight.  When
    they or the format changed, the catalog entry is made anew with its properties; if that
    fails, the old entry comes back.  Files are not touched.
    """
    if not spark.catalog.tableExists(name):
        _create_table(spark, name, path, table_format)
        return
    old_path, old_format = table_location(spark, name), _detail(spark, name, "Provider")
    same = old_format == table_format and _columns(spark.table(name)) == _columns(spark.read.format(table_format).load(path))
    if same:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{_quote(path)}'")
        spark.sql(f"REFRESH TABLE {name}")
        return
    properties = table_properties(spark, name)
    spark.sql(f"DROP TABLE {name}")
    try:
        _create_table(spark, name, path, table_format)
    except Exception:
        _create_table(spark, name, old_path, old_format)
        raise
    finally:
        set_properties(spark, name, properties)


def _create_table(spark: SparkSession, name: str, path: str, table_format: str) -> None:
    spark.sql(f"CREATE TABLE {name} USING {table_format} LOCATION '{_quote(path)}'")


def switch_tables(spark: SparkSession, versions: dict[str, str], table_format: str = "parquet") -> None:
    """Points every table at its new version folder, or leaves all of them as they were.

    If one table can't be switched, those before it go back to their old folders, and tables
    that did not exist before are taken out of the catalog again.
    """
    old = {name: (table_location(spark, name), _detail(spark, name, "Provider")) for name in versions if spark.catalog.tableExists(name)}
    switched = []
    try:
        for name, path in versions.items():
            register_table(spark, name, path, table_format)
            switched.append(name)
    except Exception:
        for name in switched:
            if name in old:
                register_table(spark, name, *old[name])
            else:
                spark.sql(f"DROP TABLE {name}")
        raise
    for path in versions.values():
        mark_published(spark, path)


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in df.schema]


def table_location(spark: SparkSession, name: str) -> str | None:
    """The folder a catalog table currently points at, or None if it is not registered."""
    return _detail(spark, name, "Location") if spark.catalog.tableExists(name) else None


def _detail(spark: SparkSession, name: str, detail: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == detail).collect()
    return rows[-1]["data_type"] if rows else None


def publish_version(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    version_path: str,
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Writes ``df`` to a fresh ``version_path``, runs ``check`` on the written data, then
    repoints ``table`` at it.

    Refuses to write into the folder the table currently reads.  If the write or the check
    fails, the catalog still points at the previous version.
    """
    current = table_location(spark, table)
    if current and current.rstrip("/").endswith(version_path.rstrip("/")):
        raise ValueError(f"refusing to overwrite {version_path}, the location {table} reads")
    df.write.mode("errorifexists").parquet(version_path)
    written = spark.read.parquet(version_path)
    if check is not None:
        check(written)
    register_table(spark, table, version_path)
    mark_published(spark, version_path)
    return written


PUBLISHED_MARKER = "_published"


def mark_published(spark: SparkSession, version_path: str) -> None:
    """Records inside a version folder that it passed its checks and was published.

    Readers skip folders starting with ``_``, so the marker never shows up as data.
    """
    marker = spark.createDataFrame([(version_path,)], "value string").coalesce(1)
    marker.write.mode("errorifexists").text(f"{version_path}/{PUBLISHED_MARKER}")


def latest_published(spark: SparkSession, versions_dir: str, before: str | None = None) -> str | None:
    """The newest published version folder under ``versions_dir`` (names sort by age), of
    those whose name sorts before ``before`` if that is given."""
    try:
        markers = spark.read.text(f"{versions_dir.rstrip('/')}/*/{PUBLISHED_MARKER}")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    if before is not None:
        markers = markers.where(F.substring_index("value", "/", -1) < before)
    row = markers.agg(F.max("value")).first()
    return row[0] if row else None


def published_versions(spark: SparkSession, versions_dir: str) -> list[str]:
    """All published version folders under ``versions_dir``, oldest first."""
    try:
        return sorted(r[0] for r in spark.read.text(f"{versions_dir.rstrip('/')}/*/{PUBLISHED_MARKER}").distinct().collect())
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise


def ensure_registered(spark: SparkSession, table: str, versions_dir: str) -> bool:
    """Registers ``table`` at its newest published version if the catalog does not know it
    (for example in a new session).  Returns whether the table is now registered."""
    if spark.catalog.tableExists(table):
        return True
    latest = latest_published(spark, versions_dir)
    if latest is None:
        return False
    register_table(spark, table, latest)
    return True


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """The properties that jobs recorded on a catalog table, without the catalog's own."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    own = ("transient_lastDdlTime", "EXTERNAL", "numFiles", "totalSize")
    return {r["key"]: r["value"] for r in rows if r["key"] not in own and not r["key"].startswith("spark.sql.")}


def set_properties(spark: SparkSession, name: str, properties: dict[str, str]) -> None:
    """Records table properties (format version, target file size, …) on a catalog table."""
    if properties:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")
