"""Toxicity scores from the nearest labelled examples.

A text is compared with labelled examples by the exact cosine of their TF-IDF vectors, and
the nearest examples vote, each by its similarity.  The examples that voted are the evidence
for the score.

Examples are looked up in an inverted index whose postings are cut into blocks.  For each
word and block the index knows the largest weight, so the best similarity that a block can
hold is known beforehand, and blocks that can't reach the nearest examples found so far are
never opened.  That changes nothing in the result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from phi_lakehouse.llm.batches import read_table, slices

_WORD = re.compile(r"\w+")
_BLOCK = 64
#: Chi-square from which a word tells the labels apart; by chance, one in 20 million does.
_TELLING = 29


@dataclass(frozen=True)
class Settings:
    """Size of the index and of the vote."""

    examples: int = 2500  # of each label at most; they are a sample by hash of their ids
    terms: int = 1500  # words that tell the labels apart best
    neighbours: int = 25
    prior_weight: float = 0.6  # similarity that the share of toxic texts is worth in a vote


def _terms(text: str) -> list[str]:
    """The words of a text and their stems: the first four letters, which inflection leaves."""
    words = _WORD.findall(text.lower())
    return words + [word[:4] + "-" for word in words if len(word) > 4]


def _telling_terms(texts: list[set[str]], toxic: np.ndarray, most: int) -> list[str]:
    """The words whose share of texts differs most between the labels, by chi-square."""
    counts = [Counter(), Counter()]
    for words, label in zip(texts, toxic):
        counts[label].update(words)
    n = np.bincount(toxic, minlength=2)
    words = sorted(w for w, c in (counts[0] + counts[1]).items() if c >= 3)
    a, b = (np.array([counts[label][w] for w in words], float) for label in (1, 0))
    total = max(1, n.sum())
    expected = (a + b) * n[1] / total
    spread = expected * (1 - (a + b) / total) * n[0] / total
    chi = (a - expected) ** 2 / np.maximum(spread, 1e-9)
    best = np.lexsort((words, -chi))[:most] if words else []
    return [words[i] for i in best if chi[i] > _TELLING]


class Index:
    """Labelled examples by word, in blocks with their largest weights."""

    def __init__(self, ids: list[int], texts: list[str], toxic: list[int], share: float, settings: Settings = Settings()):
        self.settings, self.share = settings, share
        labels = np.array(toxic, int)
        words = [_terms(t) for t in texts]
        self.terms = {w: i for i, w in enumerate(_telling_terms([set(w) for w in words], labels, settings.terms))}
        seen = np.zeros(len(self.terms))
        for w in words:
            seen[sorted({self.terms[x] for x in w if x in self.terms})] += 1
        self.idf = np.log((1 + len(texts)) / (1 + seen)) + 1
        vectors = np.zeros((len(texts), len(self.terms)), np.float32)
        for row, w in zip(vectors, words):
            at, weights = self._vector(w)
            row[at] = weights
        # Examples with one main word stand together, which keeps the bounds of blocks low.
        order = np.lexsort((ids, labels, vectors.argmax(axis=1))) if len(self.terms) else np.arange(len(ids))
        pad = -len(ids) % _BLOCK
        blocks = (len(ids) + pad) // _BLOCK
        self.weights = np.pad(vectors[order], ((0, pad), (0, 0))).T.reshape(len(self.terms), blocks, _BLOCK)
        self.largest = self.weights.max(axis=2)
        self.ids = np.pad(np.array(ids, np.int64)[order], (0, pad), constant_values=-1)
        self.toxic = np.pad(labels[order], (0, pad))
        n = np.maximum(np.bincount(labels, minlength=2), 1)
        #: A vote counts by how common its label is in the corpus, not among the examples.
        self.votes = np.array([(1 - share) / n[0], share / n[1]]) * n.sum()

    def _vector(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        known = Counter(i for w in words if (i := self.terms.get(w)) is not None)
        at = np.array(sorted(known), int)
        weights = (1 + np.log(np.array([known[i] for i in at], float))) * self.idf[at]
        return at, (weights / (np.linalg.norm(weights) or 1)).astype(np.float32)

    def nearest(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Places and similarities of the nearest examples that share a word, best first."""
        at, weights = self._vector(words)
        k = self.settings.neighbours
        places, found = np.zeros(0, int), np.zeros(0, np.float32)
        if not len(at) or not self.largest.shape[1]:
            return places, found
        bounds = weights @ self.largest[at]
        order = np.argsort(-bounds, kind="stable")
        start, step = 0, 2
        while start < len(order):
            blocks = order[start : start + step]
            start, step = start + step, step * 2  # the more blocks were needed, the more are opened at once
            least = found[k - 1] if len(found) >= k else 0.0
            if bounds[blocks[0]] <= least - 1e-5 or bounds[blocks[0]] <= 0:
                break
            scores = np.tensordot(weights, self.weights[np.ix_(at, blocks)], 1).ravel()
            places = np.concatenate([places, (blocks[:, None] * _BLOCK + np.arange(_BLOCK)).ravel()])
            found = np.concatenate([found, scores])
            best = np.lexsort((places, -found))[:k]
            places, found = places[best], found[best]
        return places[found > 0], found[found > 0]

    def score(self, text: str) -> tuple[float, list[int]]:
        """A score from 0 to 1 and the ids of the examples that it rests on."""
        places, similar = self.nearest(_terms(text))
        labels = self.toxic[places]
        votes = similar.astype(float) * self.votes[labels]
        prior = self.settings.prior_weight
        score = (votes[labels == 1].sum() + prior * self.share) / (votes.sum() + prior)
        return float(score), self.ids[places[:5]].tolist()


def fit(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Index:
    """An index of labelled documents: ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Takes up to ``settings.examples`` of each label.  Null labels and texts are left out, and
    of a repeated document one copy counts.  Without examples, or if no word tells the labels
    apart, every text gets the share of toxic texts among the labelled ones (0 without any).
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    rows = []
    for label in (0, 1):
        chosen = known.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(settings.examples)
        found = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        rows += found.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic")).collect()
    rows.sort(key=lambda r: r["doc_id"])
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return Index([r["doc_id"] for r in rows], [r["text"] for r in rows], [r["toxic"] for r in rows], share, settings)


def score_texts(docs: DataFrame, index: Index, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score`` and ``evidence`` (ids of the nearest examples) of every row.

    A text without a known word, also a null or empty one, gets the share of toxic texts
    among the labelled ones.  Repeated rows give repeated results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)  # its size is set by Settings

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scored = [shared.value.score(value or "") for value in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"), pa.array([s for s, _ in scored], pa.float64()),
                    pa.array([e for _, e in scored], pa.list_(pa.int64())),
                ],
                names=[key, "score", "evidence"],
            )

    pruned = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    schema = StructType([docs.schema[key], StructField("score", DoubleType()), StructField("evidence", ArrayType(LongType()))])
    return pruned.mapInArrow(apply, schema)


def document_toxicity(spark: SparkSession, source_dir: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity of every document.  A quarter of the ids is held out from learning."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    index = fit(docs.where(~held_out), read_table(spark, source_dir, "labels").where(~held_out))
    return score_texts(docs, index).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence"
    )
