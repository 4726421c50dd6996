"""Deleted bytes against a plain look-up of every 50-byte string."""

import random

import pytest

from phi_lakehouse.llm import substrings


def expected(docs):
    order = sorted(docs, key=lambda d: (d[0] is None, d[0] or 0))
    seen = {}
    for key, text in order:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            seen.setdefault(data[i : i + 50], key)
    for key, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if seen[data[i : i + 50]] != key:
                gone[i : i + 50] = b"\1" * 50
        runs = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        yield key, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)


def corpus():
    rng = random.Random(2)
    words = [rng.choice("abcdeé") * rng.randint(1, 4) + str(rng.randint(0, 9)) for _ in range(60)]
    some = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passages = [some(rng.randint(8, 60)) for _ in range(12)]
    docs = []
    for i in range(80):
        parts = [rng.choice(passages) if rng.random() < 0.4 else some(rng.randint(0, 30)) for _ in range(rng.randint(0, 5))]
        docs.append((i, "".join(parts)))
    cut = passages[0][:49], passages[0][:50], passages[0][:51]
    docs += [(100 + i, text) for i, text in enumerate(cut)]
    docs += [(110, None), (111, ""), (112, "a" * 500), (113, "b" + "a" * 70), (114, docs[3][1]), (114, docs[3][1]), (None, docs[5][1])]
    docs += [(115, "ab" * 100), (116, "ba" * 60), (117, "x" * 49), (118, "x" * 49)]
    return docs


@pytest.mark.parametrize("block", [4 << 20, 3000])
def test_deleted_bytes_match_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(substrings, "_BLOCK_BYTES", block)
    docs = corpus()
    df = spark.createDataFrame([(k, t, "x") for k, t in docs], "doc_id long, text string, block string")
    got = [(*tuple(r)[:4], bytes(r["kept"])) for r in substrings.delete_repeated_substrings(df).collect()]
    assert sorted(got, key=str) == sorted(expected(docs), key=str)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert substrings.delete_repeated_substrings(df).collect() == []
