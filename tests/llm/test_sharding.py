"""Shards hold every row once, in gapless slots, and mix the input evenly."""

import zlib
from collections import Counter

import numpy as np

from phi_lakehouse.llm import sharding


def test_matrix_has_exact_margins():
    sizes = [0, 5, 1000, 1, 333, 77]
    matrix = sharding.communication_matrix(sizes, 7, seed=1)
    assert matrix.sum(axis=1).tolist() == sizes
    assert max(matrix.sum(axis=0)) - min(matrix.sum(axis=0)) <= 1


def test_large_draws_follow_the_same_law_as_small_ones(monkeypatch):
    free, n = np.array([3, 5, 2]), 4
    rng = np.random.default_rng(3)
    direct = Counter(tuple(rng.multivariate_hypergeometric(free, n)) for _ in range(20_000))
    monkeypatch.setattr(sharding, "_DRAWN_AT_ONCE", 0)
    tossed = Counter(tuple(sharding.draw_places(rng, free, n)) for _ in range(20_000))
    assert set(tossed) == set(direct)
    assert all(abs(tossed[k] - direct[k]) < 400 for k in direct)


def test_billions_of_rows_have_exact_margins():
    sizes = [3_000_000_001, 17, 5_000_000_000, 2_500_000_000]
    matrix = sharding.communication_matrix(sizes, 40, seed=1)
    assert matrix.min() >= 0 and matrix.sum(axis=1).tolist() == sizes
    assert max(matrix.sum(axis=0)) - min(matrix.sum(axis=0)) <= 1
    assert len(set(matrix[2])) > 30  # a shuffle deals unevenly


def test_matrix_has_exact_margins_by_tosses(monkeypatch):
    monkeypatch.setattr(sharding, "_DRAWN_AT_ONCE", 500)
    sizes = [700, 100, 399, 2, 498, 0, 13]
    matrix = sharding.communication_matrix(sizes, 9, seed=1)
    assert matrix.sum(axis=1).tolist() == sizes
    assert max(matrix.sum(axis=0)) - min(matrix.sum(axis=0)) <= 1


def test_slots_are_gapless_and_rows_survive(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_SLICE_ROWS", 20)
    rows = [(i % 50 or None, "same", i) for i in range(1003)]
    df = spark.createDataFrame(rows, "doc_id int, shard string, place int").repartition(5)
    got = sharding.shuffle_into_shards(df, 8).collect()
    assert Counter((r["doc_id"], r["place"]) for r in got) == Counter((a, c) for a, _, c in rows)
    for shard in range(8):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) in (125, 126)
    # A row's old place says nothing about its new one.
    assert abs(np.corrcoef([r["place"] for r in got], [r["slot"] * 8 + r["shard"] for r in got])[0, 1]) < 0.15


def test_document_sizes_checksums_and_empty_table(spark, scratch):
    docs = spark.createDataFrame([(1, "é"), (1, "é"), (None, None)], "doc_id long, text string")
    docs.write.parquet(f"{scratch}/a/documents.parquet")
    docs.limit(0).write.parquet(f"{scratch}/b/documents.parquet")
    got = sorted((r["size"], r["text_crc32"]) for r in sharding.document_shards(spark, scratch + "/a").collect())
    assert got == [(16, 0)] + [(18, zlib.crc32("é".encode()))] * 2
    assert sharding.document_shards(spark, scratch + "/b").collect() == []
