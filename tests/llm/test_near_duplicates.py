"""Groups of near duplicates against a comparison of all pairs."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from phi_lakehouse.llm import near_duplicates as nd
from phi_lakehouse.llm.components import connected_components


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(docs):
    sets = [shingle_set(text) for _, text in docs]
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    for (key, _), a, g in zip(docs, sets, group):
        yield key, len(a), min((k for (k, _), h in zip(docs, group) if h == g and k is not None), default=None)


def corpus():
    rng = random.Random(9)
    text = lambda n: [rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(n)]
    docs = []
    for family in range(25):
        words = text(rng.choice([3, 6, 12, 40, 150, 400]))
        for copy in range(rng.choice([1, 2, 5])):
            docs.append((len(docs), " ".join(words)))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = "new" + str(rng.random())
    docs += [(900, None), (901, ""), (902, " \n"), (903, docs[3][1].upper()), (903, docs[3][1]), (None, docs[8][1]), (None, "alone here")]
    return docs


@pytest.mark.parametrize("tile, most_keys", [(4000, 24), (3, None)])
def test_groups_match_all_pairs(spark, monkeypatch, tile, most_keys):
    monkeypatch.setattr(nd, "_TILE", tile)
    docs = corpus()
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = [(r["doc_id"], r["size"], r["component"]) for r in nd.similar_texts(df, most_keys=most_keys).collect()]
    assert sorted(got, key=str) == sorted(expected(docs), key=str)


def test_one_of_each_group_stays(spark):
    rows = [(3, "a b c d e f", 1), (2, "A b c d e f", 2), (2, "A b c d e f", 2), (5, None, 3), (6, "x", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int")
    assert sorted(nd.keep_one_of_each(docs).collect()) == [(2, "A b c d e f", 2), (5, None, 3), (6, "x", 4)]
    assert nd.keep_one_of_each(docs.limit(0)).collect() == []


def test_long_texts_and_clashing_columns(spark):
    rng = random.Random(2)
    words = [f"w{rng.randrange(5000)}" for _ in range(30000)]
    near = words[:100] + ["other"] + words[101:]
    half = words[:15000] + [f"v{i}" for i in range(15000)]
    rows = [(i, " ".join(t), i, "x") for i, t in enumerate([words, near, half, words[:20000], words[:14000]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key long, _digest string")
    firsts = {c for _, _, c in expected([(r[0], r[1]) for r in rows])}
    assert {r["_key"] for r in nd.keep_one_of_each(docs).collect()} == firsts and len(firsts) == 4


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


@pytest.mark.parametrize("shared", [0, 30, 100, 160, 199])
def test_similar_sets_have_a_key_in_common_but_no_boilerplate(shared):
    rng = np.random.default_rng(shared)
    draw = lambda n: rng.integers(0, 2**64, n, np.uint64)
    common = np.sort(draw(300))
    for most in (24, None):
        for _ in range(200):
            first = np.unique(np.concatenate([rng.choice(common, shared, replace=False), draw(200 - shared)]))
            # Of 200 shingles 28 give way to others: the sets are just 75 % alike.
            second = np.unique(np.concatenate([rng.permutation(first)[:172], draw(28)]))
            keys = [nd.lookup_keys(found, common, most) for found in (first, second)]
            assert len(np.intersect1d(*keys))
            if shared <= 30:
                assert not np.isin(np.concatenate(keys), common).any()


def test_texts_that_share_only_boilerplate_do_not_meet(spark, monkeypatch):
    monkeypatch.setattr(nd, "_ONE_IN", 1)
    footer = " all rights reserved by the owner of this page"
    texts = [(i, i, " ".join(f"w{i}x{j}" for j in range(30)) + footer) for i in range(60)]
    keys = nd._signatures(spark.createDataFrame(texts, "key long, digest long, text string"), 24).select("keys").collect()
    met = Counter(k for row in keys for k in row["keys"])
    assert max(met.values()) == 1
