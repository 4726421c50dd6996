"""Quality rules and the secret scan against plain versions."""

import hashlib
import random
import re
import string

from phi_lakehouse.llm import quality, secrets

COMMON = "the of and to in a is that for it as was with be by on".split()


def prose(seed):
    """Sentences of common words and others, without repeated runs."""
    rng = random.Random(seed)
    words = [rng.choice(COMMON) if rng.random() < 0.5 else "".join(rng.choices("aeinorstl", k=6)) for _ in range(160)]
    return ". ".join(" ".join(words[i : i + 9]).capitalize() for i in range(0, 160, 9)) + "."


PROSE = "The cat sat on the mat and it was glad of the sun that is in the yard, for this is as it was by the sea. "


def base(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    failed = len(words) < 20 or 100 * len(hit) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(hit), failed


def test_base_measures_and_verdicts(spark, scratch):
    good = [prose(n) for n in range(40)]
    odd = [None, "", " \n\t", "é" * 5000, "a\n a\na\n\na\x0bb", "x y " * 40, PROSE * 4, "| ## | %% |" * 200, "   # \n# \n"]
    rows = [(i, t, "en") for i, t in enumerate(good + odd)] + [(1, None, None), (2, good[0], None), (3, good[1], "xx")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    got = quality.document_quality(spark, scratch).collect()
    assert sorted(tuple(r)[:7] for r in got) == sorted((i, *base(t)) for i, t, _ in rows)
    assert all(r["kept"] for r in got if r["n_words"] == 160)
    assert not [r for r in got if r["base_failed"] and r["kept"]]


def test_markup_is_rejected_and_rows_stay_whole(spark):
    good = [(i, prose(i), "en", "x") for i in range(30)]
    bad = [(99, " ".join(f"w{i}ord*** %%% |" for i in range(200)), "en", "x")]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string, kept string")
    assert sorted(quality.keep_good(docs).collect()) == sorted(docs.where("doc_id < 99").collect())


def test_every_language_has_its_own_reference(spark):
    # The texts are made up: letters and common words of three languages, in no real order.
    common = {"ru": "и в не на я что он с как это", "fi": "ja on ei se että oli hän mutta kun niin", "zh": "的 是 了 在 我 有 他 这 们 中"}
    letters = {"ru": "оеаинтсрвл", "fi": "aitneslokä", "zh": "一不人大上国个来地到"}

    def written(name, seed):
        rng = random.Random(seed)
        words = common[name].split()
        return " ".join(rng.choice(words) if rng.random() < 0.4 else "".join(rng.choices(letters[name], k=6)) for _ in range(200))

    good = [(i, prose(i), "en") for i in range(30)] + [(100 + i, written(n, i), n) for i, n in enumerate(["ru", "fi", "zh"] * 30)]
    few = [(300, written("ru", 300), "xx"), (301, written("fi", 301), None)]
    bad = [(400, " ".join(f"w{i}ord*** %%% |" for i in range(200)), "ru")]
    docs = spark.createDataFrame(good + few + bad, "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in quality.keep_good(docs).collect()) == [i for i, _, _ in good + few]


def test_short_texts_may_stray_by_chance(spark):
    rng = random.Random(3)
    # Made-up texts, all drawn from the same shares of words as common English ones.
    weights = [6, 3, 3, 2.5, 2, 2, 1, 1, 1, 0.9, 0.8, 0.8, 0.7, 0.6, 0.6, 0.5, 75]
    drawn = lambda n: " ".join(w or "".join(rng.choices("aeinorstl", k=6)) for w in rng.choices([*COMMON, ""], weights, k=n))
    docs = spark.createDataFrame([(i, drawn(60 if i % 2 else 600), "en") for i in range(1200)], "doc_id long, text string, lang string")
    assert quality.keep_good(docs).count() >= 1194
    none = (2000, " ".join("".join(rng.choices("aeinorstl", k=6)) for _ in range(2000)), "en")
    assert quality.keep_good(docs.union(spark.createDataFrame([none], docs.schema))).where("doc_id = 2000").count() == 0


# All credentials below are made up for the test.
def test_pattern_spans():
    text = "é API_KEY = 'abc/def' passwd:12345 token: token : abcdefgh AKIA" + "Z9" * 8 + " " + "0af1" * 6 + " AKIA" + "Z" * 15
    found = [(k, text[a:b]) for k, a, b in secrets.find_secrets(text) if k != "entropy"]
    assert found == [("assign", "API_KEY = 'abc/def"), ("access", "AKIA" + "Z9" * 8), ("hex", "0af1" * 6)]


def test_entropy_spans():
    key = "q7Rt2ZpX9vLm4KcW8sBd1NfY6hJg3"
    assert secrets.find_secrets(f"see {key} here") == [("entropy", 4, 4 + len(key))]
    for harmless in ("3f2b8c1e-9d47-4a6b-8e15-7c0d2f9a1b3e", "a1" * 20, "internationalisation-of-words", "sha256-" + key, "1234567890" * 3):
        assert not [s for s in secrets.find_secrets(harmless) if s[0] == "entropy"], harmless


def test_entropy_spans_keep_clear_of_pattern_spans():
    rng = random.Random(5)  # made-up credentials
    key = lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=24))
    makers = (key, lambda: f"token={key()}", lambda: f"secret: {'0af1' * 7}", lambda: f"{key()}/AKIA{'Z9' * 9}/{key()}")
    text = " ".join(rng.choice(makers)() for _ in range(400))
    found = secrets.find_secrets(text)
    known = [(a, b) for kind, a, b in found if kind != "entropy"]
    free = [s for s in secrets.entropy_spans(text) if not any(a < s[1] and s[0] < b for a, b in known)]
    assert [(a, b) for kind, a, b in found if kind == "entropy"] == free and len(free) > 50


def test_references_do_not_depend_on_how_texts_are_stored(spark, monkeypatch):
    # Words that are common in few texts only, and ties between the last common words.
    rows = [(n, prose(n) + f" rare{'abc'[n % 3]}" * (n % 4), "en") for n in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    whole = quality.learn_references(docs.coalesce(1))["en"]
    monkeypatch.setattr(quality, "_HELD_WORDS", 50)
    cut = quality.learn_references(docs.repartition(13))["en"]
    assert whole[2] == cut[2] and all((a == b).all() for a, b in zip(whole[:2], cut[:2]))


def test_random_keys_of_any_length_are_found():
    rng = random.Random(11)
    small, mixed = string.ascii_lowercase + string.digits, string.ascii_letters + string.digits
    for letters in (small, mixed, mixed + "+/"):
        for length in (20, 24, 40, 64):
            keys = ["".join(rng.choices(letters, k=length)) for _ in range(2000)]
            keys = [k for k in keys if re.search("[0-9]", k)]
            assert sum(not secrets.entropy_spans(k) for k in keys) < 0.02 * len(keys), (letters, length)
    assert secrets.entropy_spans("/q7Rt2ZpX9vLm4KcW8sBd1NfY6hJg3")
    uuid = "3f2b8c1e-9d47-4a6b-8e15-7c0d2f9a1b3e"
    for harmless in ("/usr/lib/python3/dist-packages/numpy2", f"/api/v2/users/{uuid}", "https://host/Archive2023/Report-Part2/page17"):
        assert not secrets.entropy_spans(harmless), harmless
    assert not secrets.entropy_spans("data:image/png;base64," + "q7Rt2ZpX9vLm4KcW8sBd1NfY6hJg3" * 3)


def test_secret_digests(spark, scratch):
    rows = [(1, "token=abcdef"), (1, None), (None, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = sorted((r["n_assign"], r["base_sha256"], r["spans"]) for r in secrets.document_secrets(spark, scratch).collect())
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got == [(0, sha(""), "")] * 2 + [(1, sha("assign:0:12"), "assign:0:12")]
