"""Token ids against a reference encoder, toxicity on held-out texts, and the whole pipeline."""

import hashlib
import random
import struct

import pytest
import tiktoken

import corpus_pipeline
from helpers import data_dir
from phi_lakehouse.llm import tokenize, toxicity


def test_tokens_match_the_reference_encoder(spark, scratch):
    tokens = tokenize.read_ranks(tokenize.default_ranks())
    reference = tiktoken.Encoding(
        "own", pat_str=tokenize.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={}
    )
    rng = random.Random(4)
    parts = ["a", "the", " ", "  ", "\n", "\x1c", "\x85", "é", "日本", "😀", "'s", "12", "==", "<|endoftext|>", "ing", "́", "aaaa"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(400)] + [None, "", "a" * 20000, "word " * 5000]
    rows = list(enumerate(texts)) + [(0, texts[0])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    expected = []
    for i, text in rows:
        ids = reference.encode_ordinary(text or "")
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append((i, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, tokenize.document_tokens(spark, scratch).collect())) == sorted(expected)


def test_new_short_words_are_merged_together(monkeypatch):
    encoder = tokenize.Encoder(tokenize.read_ranks(tokenize.default_ranks()))
    rng = random.Random(8)
    words = ["".join(rng.choices("abdeinorstéß", k=rng.randint(6, 60))) for _ in range(2000)]
    alone = {word: encoder.encode_piece(word.encode()) for word in words}
    calls, one_by_one = [], encoder.encode_piece
    monkeypatch.setattr(encoder, "encode_piece", lambda piece: calls.append(piece) or one_by_one(piece))
    for word, packed in zip(words, encoder.encode(words)):
        assert packed == struct.pack(f"<{len(alone[word])}I", *alone[word])
    assert all(len(piece) > encoder.SHORT or piece in encoder.ids for piece in calls) and calls
    assert max(map(len, encoder.known)) <= encoder.KEPT_LENGTH


def test_toxicity_of_held_out_texts(spark, scratch):
    rng = random.Random(6)  # "zub" and "grolk" stand for insults
    word = lambda: "".join(rng.choices("abcdeinorst", k=5))
    rows, labels = [], []
    for i in range(800):
        toxic = int(i % 5 == 0)
        words = [word() for _ in range(rng.randint(10, 60))]
        words += rng.sample(["zub", "grolk", "zubbing", "grolkish"], 2) * toxic
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    rows += [(900, None), (901, ""), (None, "zub"), (5, rows[5][1])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels + [(3, None)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = toxicity.document_toxicity(spark, scratch).collect()
    told = dict(labels)
    held = [r for r in got if r["held_out"] and r["doc_id"] in told]
    assert len(got) == len(rows) and len(held) > 100 and all(0 <= r["score"] <= 1 for r in got)
    assert sum(r["predicted"] == told[r["doc_id"]] for r in held) >= 0.97 * len(held)
    assert {r["predicted"] for r in got if r["doc_id"] in (900, 901)} == {0}


@pytest.mark.parametrize("marks", [[], [0] * 40, [1] * 40, [0, 1] * 20])
def test_labels_without_telling_words_give_the_base_rate(spark, scratch, marks):
    rows = [(i, "the same words in every text") for i in range(len(marks))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(list(enumerate(marks)), "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = toxicity.document_toxicity(spark, scratch).collect()
    learned = [marks[r["doc_id"]] for r in got if not r["held_out"]]
    assert len(got) == len(marks) and all(abs(r["score"] - sum(learned) / len(learned)) < 1e-9 for r in got)


def test_nearest_examples_are_exact():
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choices(vocabulary[i % 2 * 15 :][:25], k=12)) for i in range(900)]
    index = toxicity.Index(list(range(900)), texts, [i % 2 for i in range(900)], 0.5)
    flat = index.weights.reshape(len(index.terms), -1)
    for text in texts[:50]:
        at, weights = index._vector(text.split())
        every = sorted((weights @ flat[at]).tolist(), reverse=True)[:25]
        _, found = index.nearest(text.split())
        assert max(abs(a - b) for a, b in zip(every, found.tolist())) < 1e-4


def test_pipeline_keeps_columns_until_the_last_stage(spark):
    source = data_dir("sf0.001")
    docs = spark.read.parquet(source + "/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, source).schema.names == docs.columns
    result = corpus_pipeline.run(spark, source)
    assert 0 < result.count() <= docs.count() and result.where("n_tokens * 4 <> octet_length(ids)").isEmpty()
