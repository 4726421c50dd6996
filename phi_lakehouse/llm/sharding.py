"""Uniform shuffle of a corpus into shards of exactly equal row counts.

How many rows each partition sends to each shard is drawn first, from the distribution that a
perfect shuffle of all rows would have (multivariate hypergeometric).  The partitions then
only need to permute their own rows and deal them out by these counts, and the shards to
permute what they get.  Shard sizes are exact, and no task ever orders the whole corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phi_lakehouse.llm.batches import broadcast_if_small, read_table, saved

#: Among more rows than these, numpy draws no hypergeometric numbers.
_DRAWN_AT_ONCE = 900_000_000
#: Rows of a shard that one task orders.
_SLICE_ROWS = 500_000
#: Partitions whose numbers are sent to all tasks; the numbers of more are joined by a shuffle.
_SENT_ENDS = 100_000


def draw_places(rng: np.random.Generator, free: np.ndarray, n: int) -> np.ndarray:
    """How many of ``n`` places, drawn from all free ones without replacement, lie in each shard.

    Among very many places, each is taken or left by its own toss first.  Then as many as there
    are too many are put back, or missing ones are added, drawn in the same way.  All sets of
    ``n`` places stay equally likely, so the numbers are as exact as those of a small draw.
    """
    total = int(free.sum())
    if total <= _DRAWN_AT_ONCE:
        return rng.multivariate_hypergeometric(free, n, method="marginals")
    taken = rng.binomial(free, n / total)
    missing = n - int(taken.sum())
    if missing < 0:
        return taken - draw_places(rng, taken, -missing)
    return taken + draw_places(rng, free - taken, missing) if missing else taken


def communication_matrix(sizes: list[int], shards: int, seed: int) -> np.ndarray:
    """How many rows each partition (row) sends to each shard (column).

    Rows add up to ``sizes``; columns to shard sizes that are at most one apart.
    """
    rng = np.random.default_rng(seed)
    matrix = np.zeros((len(sizes), shards), np.int64)
    # Shard s has the places s, s + shards, s + 2 * shards, ... of all rows.
    free = (sum(sizes) - 1 - np.arange(shards)) // shards + 1
    for row, size in zip(matrix, sizes):
        row[:] = draw_places(rng, free, size)
        free = free - row
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``rows`` with a shard from 0 and the row's place in it, ``slot``, gapless from 0.

    Every assignment of rows to places is equally likely.  Equal rows are dealt out one by
    one; nulls do not matter, since no column of ``rows`` is read; columns named like the two
    new ones are replaced.  An empty table stays empty.
    """
    spark = rows.sparkSession
    names = [c for c in rows.columns if c not in (shard, slot)]
    payload = F.struct(*[rows[c] for c in names]).alias("row")
    # Permute locally: a row's id holds its partition and its place there, from 0.
    permuted = rows.select(payload, F.rand(seed).alias("draw")).sortWithinPartitions("draw")
    kept = saved(permuted.select("row", F.monotonically_increasing_id().alias("id")))
    partition = F.shiftright("id", 33).cast("int")
    place = F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = {r["part"]: r["count"] for r in kept.groupBy(partition.alias("part")).count().collect()}
    order = sorted(sizes)
    matrix = communication_matrix([sizes[p] for p in order], shards, seed)
    ends = spark.createDataFrame(
        [(p, row) for p, row in zip(order, np.cumsum(matrix, axis=1).tolist())], "part int, ends array<bigint>"
    )

    def draw(n: int) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(n), F.col("id"))

    # The place tells the shard.  There is one row of ends for each partition, however large.
    sent = (
        kept.select("row", "id", partition.alias("part"), place.alias("place"))
        .join(broadcast_if_small(ends, _SENT_ENDS), "part")
        .select("row", "id", F.size(F.filter("ends", lambda end: end <= F.col("place"))).alias("_shard"))
    )
    # Permute again: a shard is cut into slices by chance, and each slice is ordered by chance.
    slices = max(1, sum(sizes.values()) // shards // _SLICE_ROWS)
    got = sent.withColumn("slice", F.pmod(draw(1), F.lit(slices)).cast("int"))
    key = ["_shard", "slice"]
    before = Window.partitionBy("_shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = got.groupBy(*key).count().select(*key, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy(*key).orderBy(draw(2), "id")
    return (
        got.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, key)
        .select(
            *[F.col("row").getField(c).alias(c) for c in names],
            F.col("_shard").alias(shard),
            (F.col("start") + F.col("place")).cast("long").alias(slot),
        )
    )


def document_shards(spark: SparkSession, source_dir: str, shards: int = 40, seed: int = 0) -> DataFrame:
    """The shard and slot of every document, with its size and checksum.

    The size is that of the UTF-8 text plus 16 bytes for a record's frame.  Shards hold equal
    numbers of rows, at most one apart; a larger number of shards deals all rows anew, so no
    ``grown_shard`` is given.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shuffle_into_shards(docs, shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
