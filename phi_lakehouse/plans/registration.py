"""Registering raw extracts as typed catalog tables.

Each extract is registered twice: ``raw_<name>`` is an external table over the files as they
are (all text), and ``<name>`` is a view over it that reads every column as its inferred
type.  No data is copied; the types live in the catalog, as a crawler would record them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from phi_lakehouse.operators.inference import infer_types, typed_expression
from phi_lakehouse.plans.context import JobContext
from phi_lakehouse.sources.raw import ENCOUNTER_FIELDS, OVERFLOW_FIELDS, PATIENT_FIELDS, scan_catalog_table, table_path
from phi_lakehouse.sources.sinks import register_table

RAW_TABLES = ("patient_extract", "encounter_extract")


def register_raw(spark: SparkSession, raw_name: str, source_dir: str, name: str, columns: list[str]) -> None:
    """Registers the raw files: the Parquet table, or else the CSV export (header, all text)."""
    try:
        spark.read.parquet(table_path(source_dir, name))
        register_table(spark, raw_name, table_path(source_dir, name))
        return
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    cols = ", ".join(f"`{c}` STRING" for c in columns)
    spark.sql(f"DROP TABLE IF EXISTS {raw_name}")
    spark.sql(
        f"CREATE TABLE {raw_name} ({cols}) USING csv OPTIONS (header 'true') "
        f"LOCATION '{table_path(source_dir, name, 'csv')}'"
    )


def register_typed(spark: SparkSession, ctx: JobContext, name: str, inferred: list[tuple[str, str]]) -> str:
    """Registers the raw files and a typed view over them; returns the view's name."""
    ctx.lakehouse.ensure_database(spark)
    raw_name = ctx.lakehouse.table("raw_" + name)
    register_raw(spark, raw_name, ctx.source_dir, name, [c for c, _ in inferred])
    view = ctx.lakehouse.table(name)
    cols = ", ".join(typed_expression(c, t) for c, t in inferred)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {cols} FROM {raw_name}")
    return view


def raw_table(ctx: JobContext, name: str) -> DataFrame:
    """An extract read by its catalog name ``raw_<name>``, which is registered first."""
    ctx.lakehouse.ensure_database(ctx.spark)
    columns = {"patient_extract": PATIENT_FIELDS + OVERFLOW_FIELDS, "encounter_extract": ENCOUNTER_FIELDS}[name]
    register_raw(ctx.spark, ctx.lakehouse.table("raw_" + name), ctx.source_dir, name, list(columns))
    return scan_catalog_table(ctx.spark, ctx.lakehouse.database, "raw_" + name)


def register_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inferred type of every raw column; each extract is registered with those types."""
    ctx = JobContext.open(spark, source_dir, keyed=False)
    results = []
    for name in RAW_TABLES:
        inferred = infer_types(ctx.read(name), name).cache()
        pairs = [(r["column_name"], r["inferred_type"]) for r in inferred.orderBy("ordinal").collect()]
        register_typed(spark, ctx, name, pairs)
        results.append(inferred)
    return reduce(lambda a, b: a.unionByName(b), results)


# A DuckDB statement of the inferred types, over the input tables registered as views under
# their own names, generated from the column lists of the extracts.

_TS = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"
_DEC = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"


def _inference_row(table: str, column: str, ordinal: int) -> str:
    v = '"' + column + '"'
    big = f"regexp_full_match({v}, '-?[0-9]+') AND try_cast({v} AS BIGINT) IS NOT NULL AND NOT regexp_matches({v}, '^-?0[0-9]')"
    dbl = f"regexp_full_match({v}, '{_DEC}') AND try_cast({v} AS DOUBLE) IS NOT NULL"
    date = f"regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({v}, '%Y-%m-%d') IS NOT NULL"
    ts = f"regexp_full_match({v}, '{_TS}') AND try_strptime({v}, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {ordinal} AS ordinal,
  CASE WHEN count(*) = 0 THEN 'string'
       WHEN bool_and({big}) THEN 'bigint'
       WHEN bool_and({dbl}) THEN 'double'
       WHEN bool_and({date}) THEN 'date'
       WHEN bool_and({ts}) THEN 'timestamp'
       ELSE 'string' END AS inferred_type
FROM {table} WHERE {v} IS NOT NULL AND {v} <> ''"""


REGISTER_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    [_inference_row("patient_extract", c, i) for i, c in enumerate(PATIENT_FIELDS + OVERFLOW_FIELDS)]
    + [_inference_row("encounter_extract", c, i) for i, c in enumerate(ENCOUNTER_FIELDS)]
)
