"""Near duplicates: texts whose sets of five-word shingles are 75 % alike.

Shingles are 64-bit hashes, and equal sets count as one text.  Two sets that are similar
enough have one of their first shingles in common, whatever the order, so texts meet in tiles,
one for each such shingle and band of set sizes: similar sets are of similar size, so a band
meets only itself and the next one.  Shingles of boilerplate, which more texts share the more
there are, come last in that order; else the texts that meet would grow with the square of the input.  Every text has a bitmap of its hashed shingles: bits that one text has
and another lacks bound their overlap from above.  Texts whose bound allows a link form candidate groups.  Within
those, the sorted shingles themselves are intersected, which decides every link exactly.

Only whether texts are connected matters, so texts that are connected already are not compared
again.  That makes a large group of copies cheap: its members all match the first one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from phi_lakehouse.llm.batches import read_table, saved, slices, utf8
from phi_lakehouse.llm.components import connected_components

SHINGLE = 5
PERCENT = 75
#: A set's first shingles that it is looked up by.  Of sets of at most 92 shingles these are
#: as many as exactness needs.  Of larger ones, two that are just similar enough share none of
#: their first 24 with a probability below 0.25 ** 24, less than that of equal hashes.
_KEYS = 24
#: Common shingles stand in at least so many texts of one in so many.  They only decide the order
#: of keys, so what this estimate misses costs time and changes no result.
_COMMON, _ONE_IN = 16, 64
#: Above this share of rare shingles a set needs no keys among the common ones.
_RARE = 0.6
_BITS = 1024
#: Two sets of similar size lie in one band or in neighbouring ones: 100 / 75 is below this ratio.
_BAND = 1.35
#: Texts of one side of a tile; larger groups are cut into tiles that pair up all their parts.
_TILE = 4000
#: Shingles that count as one text of a tile, so that tiles of long texts hold fewer of them.
_LONG = 2000

_PLACES = np.array([int(x) | 1 for x in np.random.default_rng(5).integers(1, 2**62, 2 * SHINGLE)], np.uint64)


def shingles(text: bytes) -> np.ndarray:
    """The distinct shingles of a text, sorted.  Fewer than five words are one shingle."""
    words = text.lower().split()  # of bytes, this lowers A-Z and splits at ASCII white space
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    places = _PLACES[:SHINGLE] if size == SHINGLE else _PLACES[SHINGLE : SHINGLE + size]
    n = len(words) - size + 1
    mixed = np.full(n, size, np.uint64)
    for i, place in enumerate(places):
        mixed += (hashes[i : i + n] ^ (hashes[i : i + n] >> np.uint64(31))) * place
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def _bitmap(found: np.ndarray, width: int = _BITS) -> bytes:
    bits = np.zeros(width, np.uint8)
    bits[(found >> np.uint64(20)) % np.uint64(width)] = 1
    return np.packbits(bits).tobytes()


def _common_shingles(texts: DataFrame) -> np.ndarray:
    """Shingles that stand in very many different texts, sorted."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [shingles(text).view(np.int64) for text in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], names=["shingle"])

    some = texts.where(F.pmod("digest", F.lit(_ONE_IN)) == 0).dropDuplicates(["digest"]).select("text")
    often = some.mapInArrow(cut, "shingle long").groupBy("shingle").count().where(F.col("count") >= _COMMON)
    return np.sort(np.array([row["shingle"] for row in often.collect()], np.int64).view(np.uint64))


def lookup_keys(found: np.ndarray, common: np.ndarray, most: int | None) -> np.ndarray:
    """The shingles of a sorted set that it is looked up by.

    Of ``n`` shingles, the first ``n // 4 + 1`` in any order that all sets share are enough.  There
    are two such orders: by hash, and by hash with common shingles last.  A set that is mostly
    rare shingles uses the second, one with hardly any the first, and those between use both; sets
    that are similar enough always have an order in common.  If all common shingles of a set are
    shared, the rare ones may be less alike than the whole, so more than ``most`` of them are keys.
    """
    enough = len(found) // 4 + 1
    shared = np.zeros(len(found), bool)
    if len(common):
        shared = common[np.minimum(np.searchsorted(common, found), len(common) - 1)] == found
    rare = found[~shared]
    share = len(rare) / max(len(found), 1)
    keys = found[:0]
    if share < _RARE:
        keys = found[: min(most or enough, enough)]
    if share > 0.25:
        needed = enough if most is None else min(enough, math.ceil(most * math.log(4) / math.log(4 * share)))
        keys = np.union1d(keys, np.concatenate([rare, found[shared]])[:needed])
    return keys


def _signatures(texts: DataFrame, most_keys: int | None) -> DataFrame:
    """For every row (key, digest, text) its set: id, size, keys and bitmap."""
    common = texts.sparkSession.sparkContext.broadcast(_common_shingles(texts))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingles(text) for text in utf8(batch.column("text"))]
            columns = {
                "key": batch.column("key"),
                "digest": batch.column("digest"),
                "node": pa.array([np.uint64(xxh3_64_intdigest(s.tobytes())).astype(np.int64) for s in sets], pa.int64()),
                "size": pa.array([len(s) for s in sets], pa.int64()),
                "keys": pa.array([lookup_keys(s, common.value, most_keys).view(np.int64) for s in sets], pa.list_(pa.int64())),
                "bits": pa.array([_bitmap(s) for s in sets], pa.binary()),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(sign, f"key {kind}, digest long, node long, size long, keys array<long>, bits binary")


def _linked(sizes: np.ndarray, overlap_of: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect all texts of a tile which are connected, found without comparing
    connected texts.  ``sizes`` ascend; ``overlap_of`` gives the overlap of one with others."""
    group = np.arange(len(sizes))
    upto = np.searchsorted(sizes, sizes * 100 // PERCENT, side="right")
    for i in range(len(sizes) - 1):
        others = np.arange(i + 1, upto[i])
        others = others[group[others] != group[i]]
        if len(others):
            overlap = overlap_of(i, others)
            for j in others[100 * overlap >= PERCENT * (sizes[i] + sizes[others] - overlap)]:
                if group[j] != group[i]:
                    group[group == group[j]] = group[i]
                    yield i, int(j)


def _by_bits(bits: np.ndarray, sizes: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    """The largest overlap that bitmaps allow."""

    def bound(i: int, others: np.ndarray) -> np.ndarray:
        theirs = bits[others]
        here = sizes[i] - np.bitwise_count(bits[i] & ~theirs).sum(axis=1, dtype=np.int64)
        there = sizes[others] - np.bitwise_count(theirs & ~bits[i]).sum(axis=1, dtype=np.int64)
        return np.minimum(here, there)

    return bound


def _by_shingles(sets: list[np.ndarray], bits: np.ndarray, sizes: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    """The exact overlap wherever the bitmaps allow a link."""
    bound = _by_bits(bits, sizes)

    def overlap(i: int, others: np.ndarray) -> np.ndarray:
        most = bound(i, others)
        for at in np.flatnonzero(100 * most >= PERCENT * (sizes[i] + sizes[others] - most)):
            theirs = sets[others[at]]
            places = np.minimum(np.searchsorted(sets[i], theirs), len(sets[i]) - 1)
            most[at] = (sets[i][places] == theirs).sum()
        return most

    return overlap


def _in_tiles(
    rows: DataFrame, group: str, links: Callable[[dict[str, list]], Iterator[tuple[int, int]]], long: int | None = None
) -> DataFrame:
    """Runs ``links`` on every tile of the rows that share ``group``; gives links of nodes.

    A tile holds one band of set sizes and the next larger one.  If they have more than ``_TILE``
    rows, they are cut into parts by hash, and every two parts make a tile, so that no task holds
    a whole large group.  With ``long``, a set counts as one row for every so many shingles.
    """
    band = F.floor(F.log("size") / math.log(_BAND)).cast("int")
    banded = rows.withColumn("band", band).withColumn("lower", F.explode(F.array(F.col("band"), F.col("band") - 1)))
    weight = F.greatest(F.lit(1.0), F.col("size") / long) if long else F.lit(1.0)
    parts = (
        banded.groupBy(group, "lower")
        .agg(F.sum(weight).alias("weight"), F.count("*").alias("n"), F.count_if(F.col("band") == F.col("lower")).alias("own"))
        .where("n > 1 and own > 0")
        .select(group, "lower", F.ceil(F.col("weight") / _TILE).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    tiled = (
        banded.join(parts, [group, "lower"])
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("tile", F.xxhash64(group, "lower", F.least("part", "other"), F.greatest("part", "other")))
        .drop(group, "band", "lower", "part", "other", "parts")
        # A fixed number, since tiles are few bytes but much work.
        .repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "tile")
        .sortWithinPartitions("tile", "size", "node")
    )
    names = tiled.columns

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(tiles: list[dict[str, list]]) -> pa.RecordBatch:
            pairs = [(t["node"][i], t["node"][j]) for t in tiles for i, j in links(t)]
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])

        held: dict[str, list] = {name: [] for name in names}
        for batch in slices(batches, 2000):
            for name in names:
                held[name] += batch.column(name).to_pylist()
            tile = np.array(held["tile"])
            ends = np.flatnonzero(np.diff(tile)) + 1
            tiles = [{n: held[n][a:b] for n in names} for a, b in zip([0, *ends[:-1]], ends) if b - a > 1]
            if len(ends):
                held = {n: held[n][ends[-1] :] for n in names}
            yield out(tiles)
        yield out([held] if len(held["tile"]) > 1 else [])

    return tiled.mapInArrow(find, "a long, b long")


def _candidate_links(tile: dict[str, list]) -> Iterator[tuple[int, int]]:
    sizes = np.array(tile["size"], np.int64)
    bits = np.frombuffer(b"".join(tile["bits"]), np.uint64).reshape(len(sizes), -1)
    return _linked(sizes, _by_bits(bits, sizes))


def _exact_links(tile: dict[str, list]) -> Iterator[tuple[int, int]]:
    sets = [shingles(text.encode("utf-8")) for text in tile["text"]]
    sizes = np.array([len(s) for s in sets], np.int64)
    width = max(_BITS, 2 << int(sizes.max()).bit_length())  # wide enough to tell the largest sets apart
    bits = np.frombuffer(b"".join(_bitmap(s, width) for s in sets), np.uint64).reshape(len(sizes), -1)
    return _linked(sizes, _by_shingles(sets, bits, sizes))


def similar_texts(
    docs: DataFrame, key: str = "doc_id", text: str = "text", most_keys: int | None = _KEYS
) -> DataFrame:
    """The group of every row: ``key``, ``digest`` (of the text), ``size`` (of its set of
    shingles) and ``component``, the smallest key that links lead to, its own included.

    Null texts and texts without words are linked with nothing.  Rows with equal sets are in
    one group.  A null key is never the smallest, unless a group has no other.

    ``most_keys`` limits by how many of its first shingles a set is looked up; without a limit
    (None) there is no chance at all of a missed link, at the price of more rows for long texts.
    """
    texts = docs.select(docs[key].alias("key"), F.xxhash64(docs[text]).alias("digest"), docs[text].cast("string").alias("text"))
    rows = saved(_signatures(texts, most_keys))
    sets = rows.where("size > 0").groupBy("node").agg(
        F.first("size").alias("size"), F.first("keys").alias("keys"), F.first("bits").alias("bits"), F.min("digest").alias("digest")
    )
    # Most shingles are in one set only, so just the others are sent on with sizes and bitmaps.
    keys = sets.select("node", F.explode("keys").alias("shingle"))
    shared = keys.groupBy("shingle").count().where("count > 1").select("shingle")
    met = saved(keys.join(shared, "shingle").join(sets.select("node", "size", "bits"), "node"))
    candidates = connected_components(_in_tiles(met, "shingle", _candidate_links))
    # One text of each set that may have a link, to compare its shingles themselves.
    chosen = sets.join(candidates, "node").select("node", "component", "size", "digest")
    # Copies are merged before they are sent, and the join finds texts where the merge left them.
    merged = texts.groupBy("digest").agg(F.min("text").alias("text"))
    distinct = merged.join(chosen, "digest").select("node", "component", "size", "text")
    links = _in_tiles(distinct, "component", _exact_links, _LONG)
    found = connected_components(links).withColumnRenamed("component", "root")
    rooted = rows.select("key", "digest", "node", "size").join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.where("size > 0").groupBy("root").agg(F.min("key").alias("component"))
    return rooted.join(smallest, "root", "left").select(
        F.col("key").alias(key), "digest", "size", F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("key")).alias("component")
    )


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of every group of near duplicates, that with the smallest key, unchanged.

    Of repeated rows one stays.  Texts without words are near duplicates of nothing.
    """
    groups = similar_texts(docs, key, text)
    order = F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("key"), "digest")
    first = groups.where("size > 0").groupBy("component").agg(F.min(order).alias("first")).select("first.key", "first.digest")
    empty = groups.where("size = 0").select(F.col(key).alias("key"), "digest").distinct()
    # Without nulls, both the merging of repeated rows and the join work on rows sent once.
    ids = ["missing", "known", "digest"]

    def with_ids(rows: DataFrame, digest: Column, *others: Column) -> DataFrame:
        known = F.coalesce(F.col(key).cast("string"), F.lit(""))
        return rows.select(F.col(key).isNull().alias("missing"), known.alias("known"), digest.alias("digest"), *others)

    kept = with_ids(first.union(empty).withColumnRenamed("key", key), F.col("digest"))
    # Rows travel as one column, so the names of their columns can't clash.
    rows = with_ids(docs, F.xxhash64(docs[text]), F.struct("*").alias("row")).dropDuplicates(ids)
    return rows.join(kept, ids, "left_semi").select("row.*")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The size of every document's set of shingles and its group of near duplicates."""
    return similar_texts(read_table(spark, source_dir, "documents")).select(
        "doc_id", F.col("size").alias("n_shingles"), F.col("component").alias("component_id")
    )
