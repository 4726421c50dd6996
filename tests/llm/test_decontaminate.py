"""Benchmark passages against a plain search for every window."""

import hashlib
import random
import re

from phi_lakehouse.llm import decontaminate as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items):
    windows = []
    for item, text in items:
        w = words(text)
        n = min(len(w), 10)
        windows += [(item, w[i : i + n]) for i in range(len(w) - n + 1) if n]
    for key, text in docs:
        w, hit, found = words(text), set(), set()
        for item, window in windows:
            for i in range(len(w) - len(window) + 1):
                if w[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(item)
        listed = ",".join(sorted(str(i) for i in found if i is not None))
        yield key, len(w), len(hit), len([i for i in found if i is not None]), hashlib.sha256(listed.encode()).hexdigest()


def write(spark, folder, docs, items):
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_hits_match_a_plain_search(spark, scratch):
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice(["a", "b", "É", "é", "c9", "Dd"]) for _ in range(n))
    items = [(i, some(rng.randint(10, 25))) for i in range(12)]
    items += [(20, "Short One"), (21, "x y z w v"), (22, None), (23, ""), (24, "?! ..."), (None, some(12)), (3, some(11))]
    docs = [(i, some(rng.randint(0, 60))) for i in range(40)]
    docs += [(100 + i, f"{some(rng.randint(0, 9))}, {text}; {some(5)}") for i, (_, text) in enumerate(items)]
    docs += [(200, None), (201, ""), (202, "one SHORT one"), (202, "one SHORT one"), (202, "x-y-z-w-v"), (None, items[0][1])]
    docs += [(203, "a " * 5000 + items[1][1])]
    write(spark, scratch, docs, items)
    got = [tuple(r)[:5] for r in d.document_contamination(spark, scratch).collect()]
    assert sorted(got, key=str) == sorted(expected(docs, items), key=str)


def test_empty_tables(spark, scratch):
    write(spark, scratch + "/a", [], [(1, "a b c")])
    write(spark, scratch + "/b", [(1, "a b c")], [])
    assert d.document_contamination(spark, scratch + "/a").collect() == []
    assert [r["n_hit"] for r in d.document_contamination(spark, scratch + "/b").collect()] == [0]


def test_contaminated_rows_go_and_others_keep_their_columns(spark):
    items = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    rows = [(1, "say One, two three four!", "x", 1, 1), (2, "one two three", "y", 2, 2), (None, None, "z", 3, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, _key int, _digest int")
    assert sorted(d.drop_contaminated(docs, items).collect(), key=str) == sorted(docs.where("digest != 'x'").collect(), key=str)
