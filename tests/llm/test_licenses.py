"""Licence notices against a plain search and planted typing errors."""

import random
import re

from phi_lakehouse.llm import licenses as li


def expected(key, text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [
        (i, n.label) for n in li.NAMES for i in range(len(words)) if words[i : i + len(n.phrase.split())] == n.phrase.split()
    ]
    at = [i for i, _ in places]
    return key, len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))


def test_names_match_a_plain_search(spark, scratch):
    rng = random.Random(4)
    pool = ["cc", "by", "CC-BY", "MIT", "license", "License,", "apache", "GNU General", "public", "gnu", "general", "é", "日本", "mit licenses", "\n# "]
    docs = [(i, " ".join(rng.choice(pool) for _ in range(rng.randint(0, 30)))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "cc by cc by"), (902, "cc by cc by"), (None, "mit license"), (903, "word " * 200_000 + "MIT LICENSE")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = li.document_licenses(spark, scratch).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted((expected(*d) for d in docs), key=str)
    for row in got:
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_notices_are_found_with_errors_up_to_the_bound():
    rng, scanner = random.Random(7), li.Scanner()
    for notice in (n for n in li.NOTICES if n.errors):
        for _ in range(60):
            letters = list(notice.phrase)
            for at in rng.sample(range(1, len(letters) - 1), notice.errors):
                if letters[at] != " ":  # no word goes as a whole, since that would take its space along
                    letters[at] = rng.choice(["x", letters[at] + "y", "" if letters[at - 1] not in ("", " ") else "x"])
            shown = "".join(letters).replace(" ", rng.choice([" ", "\n# ", ", "]))
            text = f"Ünder: {shown}; and more words"
            found = [f for f in scanner.scan(text)[1] if f["phrase"] == notice.phrase]
            assert len(found) == 1 and found[0]["errors"] <= notice.errors, (text, found)
            assert text[found[0]["start"] : found[0]["end"]] == shown and found[0]["word"] == 1
    assert scanner.scan("the license of a driver, by the terms of the public")[1] == []


def test_repeated_notices_and_clashing_columns(spark):
    text = "Released under teh MIT license. " * 500
    docs = spark.createDataFrame([(1, text, 5, 6)], "doc_id long, text string, n_words int, notices int")
    (row,) = li.scan_licenses(docs).collect()
    assert row["n_words"] == 2500 and sum(n["phrase"] == "released under the mit license" for n in row["notices"]) == 500
    assert li.scan_licenses(docs.limit(0)).collect() == []
