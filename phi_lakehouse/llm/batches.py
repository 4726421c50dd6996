"""Helpers for functions that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from phi_lakehouse.operators.reuse import broadcast_if_small, saved

__all__ = ["broadcast_if_small", "read_table", "saved", "slices", "utf8", "with_results"]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of an input folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text of a string column; a null text is empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is made of one batch stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def with_results(
    rows: DataFrame,
    key: str,
    text: str,
    results: StructType,
    function: Callable[[list[str]], list[pa.Array]],
) -> DataFrame:
    """``key`` of every row beside the columns that ``function`` makes from the texts.

    Works batch by batch, so memory is bound by one batch of texts.  A null text is empty.
    Only the two named columns are read; other columns and their names do not matter.
    """
    pruned = rows.select(rows[key].alias("key"), rows[text].cast("string").alias("text"))
    names = [field.name for field in results]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [value or "" for value in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *function(texts)], names=[key, *names])

    schema = StructType([rows.schema[key], *results])
    return pruned.mapInArrow(apply, schema)
