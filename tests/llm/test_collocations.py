"""Collocations against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from phi_lakehouse.llm import collocations as co


def expected(docs, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            if any(len(q) == 3 and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items() if len(p) == 2):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, totals[lang], -score


@pytest.mark.parametrize("burst,held", [(50_000, 1_000_000), (5, 40)])
def test_collocations_match_plain_counting(spark, burst, held):
    rng = random.Random(1)
    pool = ["the", "The", "new", "york", "é", "É", "\x1c", "日本", "a-b", "(x)", "city", "of"]
    text = lambda n: "".join(rng.choice(pool) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "!"]) for _ in range(n))
    docs = [(text(rng.randint(0, 60)), rng.choice(["en", "fr", None])) for _ in range(600)]
    docs += [(None, "en"), ("", "de"), ("new york city " * 3000, "en"), ("rare words only here", "xx")] + [docs[0]] * 3
    df = spark.createDataFrame(docs, "text string, lang string").repartition(3)
    got = [tuple(r) for r in co.collocations(df, co.Settings(top=40, burst=burst, held=held)).collect()]
    assert sorted(got) == sorted(expected(docs, 10, 40)) and len(got) > 60


def test_trie_keeps_all_counts():
    rng = np.random.default_rng(3)
    trie, plain, taken = co.PhraseTrie(burst=7), Counter(), Counter()
    for _ in range(60):
        phrases = np.sort(rng.integers(0, 40, 50) << 42 | rng.integers(0, 4, 50) << 21)
        plain.update(phrases.tolist())
        trie.add(phrases)
        if trie.size > 200:
            for found, counts in trie.take_largest(45):
                assert (np.diff(found) > 0).all()
                taken.update(dict(zip(found.tolist(), counts.tolist())))
            assert trie.size <= 45
    for found, counts in trie.take_largest(0):
        taken.update(dict(zip(found.tolist(), counts.tolist())))
    assert taken == plain and trie.size == 0


def test_clashing_columns_and_empty_table(spark):
    docs = spark.createDataFrame([("a b " * 20, "en", 1, 2)], "text string, lang string, phrase int, n int")
    assert sorted(map(tuple, co.collocations(docs).collect())) == sorted(expected([("a b " * 20, "en")], 10, 99))
    assert co.collocations(docs.limit(0)).collect() == []


def test_rare_phrases_are_not_sent_one_by_one(spark):
    rng = random.Random(9)
    text = " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(20_000))
    texts = spark.createDataFrame([(text, "en")] * 12, "text string, lang string").coalesce(1)
    assert 0 < co._parcels(texts, 1, None, co.Settings()).count() <= co._PARCELS + 1
    counts = {r["phrase"]: r["n"] for r in co._count_length(texts, 1, None, co.Settings()).collect()}
    assert counts == {word: 12 * n for word, n in Counter(text.split()).items()} | {"": 240_000}
