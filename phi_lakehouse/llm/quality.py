"""Quality rules: how far a text's letters and words lie from its language.

A reference is learned for every language from the whole corpus: its most common words, and the
usual share of each of them and of each class of characters (small and capital letters, digits,
spaces, punctuation, symbols).  A document whose own shares lie far from the reference,
measured as Jensen-Shannon distance, is markup, a table, shouting or word salad rather than
prose.  Short texts have unsteady shares, so each comparison asks for a minimum length.

Plain rules come first: a text of too few words, or one that mostly repeats itself, fails
whatever its distance.  They are all that a text is held to if its language is not given or has
too few texts to learn from.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from phi_lakehouse.llm.batches import read_table, utf8

#: How many of a language's most common words are compared.
_COMMON_WORDS = 20
#: A word's share of a text is counted in these parts.
_PARTS = 1_000_000
#: How many different words a task counts before it passes them on.
_HELD_WORDS = 300_000
#: What can be a common word: letters only, so no table bars, numbers or ends of sentences.
_LETTERS = re.compile(rb"[A-Za-z\x80-\xff]{1,64}")

#: Classes of bytes: small letter, capital letter, digit, space, punctuation, symbol, and the
#: first byte of a character beyond ASCII.  Later bytes of a character are not counted.
_CLASSES = 7
_CLASS_OF_BYTE = np.full(256, 5, np.uint8)
for _class, _chars in enumerate((
    range(97, 123), range(65, 91), range(48, 58), b" \t\n\r\x0b\x0c", b".,;:!?'\"()-",
)):
    _CLASS_OF_BYTE[list(_chars)] = _class
_CLASS_OF_BYTE[128:192] = _CLASSES
_CLASS_OF_BYTE[192:] = _CLASSES - 1

_SPACES = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_WINDOW = 8
#: Odd multipliers that mix the hashes of a window's words by their place.
_PLACES = [int(x) | 1 for x in np.random.default_rng(8).integers(1, 2**62, _WINDOW)]


@dataclass(frozen=True)
class Rules:
    """Limits of the quality rules."""

    min_words: int = 20
    max_repeated: int = 30  # percent of the words that lie in repeated windows
    min_chars: int = 450  # shorter texts are not compared by character class
    max_char_distance: float = 0.19
    min_compared_words: int = 60  # shorter texts are not compared by common words
    max_word_distance: float = 0.3  # for a long text; see word_limit
    min_texts: int = 20  # languages with fewer texts to learn from have no reference


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def _char_counts(text: bytes) -> np.ndarray:
    return np.bincount(_CLASS_OF_BYTE[np.frombuffer(text, np.uint8)], minlength=_CLASSES + 1)[:_CLASSES]


class _Common:
    """Counts the common words of a language among hashed words; the rest goes to one bin."""

    def __init__(self, words: list[bytes]):
        hashes = _word_hashes(words)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        found = at[self.hashes[at] == hashes]
        bins = np.zeros(_COMMON_WORDS + 1, np.int64)
        bins[self.order] = np.bincount(found, minlength=len(self.hashes))
        bins[-1] = len(hashes) - len(found)
        return bins


def repeated_words(hashes: np.ndarray) -> int:
    """How many words lie in a window of eight words that the text holds twice or more."""
    n = len(hashes) - _WINDOW + 1
    if n < 2:
        return 0
    windows = np.zeros(n, np.uint64)
    for place, factor in enumerate(_PLACES):
        windows += (hashes[place : place + n] ^ (hashes[place : place + n] >> np.uint64(29))) * np.uint64(factor)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + _WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def distance(counts: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance (base 2, 0 to 1) of two histograms; 0 if either is empty."""
    if not counts.sum() or not reference.sum():
        return 0.0
    p, q = counts / counts.sum(), reference / reference.sum()
    middle = (p + q) / 2
    part = lambda x: float((x[x > 0] * np.log2(x[x > 0] / middle[x > 0])).sum())
    return max(0.0, (part(p) + part(q)) / 2) ** 0.5


def word_limit(n_words: int, rules: Rules) -> float:
    """How far the common words of a text of so many words may lie from their reference.

    Words drawn at random from the reference itself lie off it by a squared distance of about
    bins / (8 ln 2 n), which the limit allows for on top of what a long text may differ.
    """
    return math.sqrt(rules.max_word_distance**2 + _COMMON_WORDS / (8 * math.log(2) * max(1, n_words)))


#: Of each language: the usual shares of characters and of common words, and those words.  Shares
#: that too few texts tell of are all 0.
Reference = dict[str, tuple[np.ndarray, np.ndarray, list[bytes]]]

#: Shares are counted in this many steps of their square root, so small ones stay apart.
_STEPS = 200


def _no_shares() -> tuple[np.ndarray, np.ndarray]:
    return np.zeros((_CLASSES, _STEPS + 1), np.int64), np.zeros((_COMMON_WORDS + 1, _STEPS + 1), np.int64)


def _steps(counts: np.ndarray) -> np.ndarray:
    return np.rint(np.sqrt(counts / max(1, counts.sum())) * _STEPS).astype(np.int64)


class _Shares:
    """Counts, for each language, how many texts have how large a share in each bin."""

    def __init__(self, common: dict[str, list[bytes]], rules: Rules):
        self.rules = rules
        self.common = {name: _Common(words) for name, words in common.items()}
        self.seen = defaultdict(_no_shares)

    def add(self, value: bytes, lang: str | None) -> None:
        if lang is None:
            return
        chars, words = _char_counts(value), value.split()
        if chars.sum() >= self.rules.min_chars:
            self.seen[lang][0][np.arange(len(chars)), _steps(chars)] += 1
        if len(words) >= self.rules.min_compared_words and lang in self.common:
            counts = self.common[lang].counts(_word_hashes(words))
            self.seen[lang][1][np.arange(len(counts)), _steps(counts)] += 1


def _median_shares(seen: np.ndarray, min_texts: int) -> np.ndarray:
    """The median share of each bin, scaled to a sum of 1 (all 0 if too few texts were seen)."""
    if seen[0].sum() < max(1, min_texts):
        return np.zeros(len(seen))
    middle = (np.cumsum(seen, axis=1) * 2 >= seen.sum(axis=1, keepdims=True)).argmax(axis=1)
    shares = (middle / _STEPS) ** 2
    return shares / max(shares.sum(), 1e-9)


def _common_words(docs: DataFrame, rules: Rules) -> dict[str, list[bytes]]:
    """The most common words of each language, by their mean share of its texts.

    By shares, a long text tells no more than a short one.  Tasks add up each word before they
    pass it on, and no word is left out, so the result is the same however the texts are stored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares: dict[str, dict[bytes, int]] = defaultdict(dict)
        held = 0

        def passed_on() -> pa.RecordBatch:
            rows = [(name, word, n) for name, parts in shares.items() for word, n in parts.items()]
            columns = list(zip(*rows)) or [[]] * 3
            types = (pa.string(), pa.binary(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "word", "parts"])

        for batch in batches:
            for name, value in zip(batch.column("lang").to_pylist(), utf8(batch.column("text"))):
                words = value.split()
                if name is None or len(words) < rules.min_compared_words:
                    continue
                parts = shares[name]
                held -= len(parts)
                for word, n in Counter(words).items():
                    if word in parts or _LETTERS.fullmatch(word):
                        parts[word] = parts.get(word, 0) + n * _PARTS // len(words)
                held += len(parts)
                if held > _HELD_WORDS:
                    yield passed_on()
                    shares.clear()
                    held = 0
        yield passed_on()

    counted = docs.mapInArrow(count, "lang string, word binary, parts long").groupBy("lang", "word").agg(F.sum("parts").alias("parts"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("parts"), "word"))
    common: dict[str, list[bytes]] = defaultdict(list)
    for row in counted.withColumn("place", place).where(F.col("place") <= _COMMON_WORDS).collect():
        common[row["lang"]].append(bytes(row["word"]))
    return dict(common)


def learn_references(docs: DataFrame, rules: Rules = Rules(), text: str = "text", lang: str = "lang") -> Reference:
    """The typical histograms of characters and common words of every language in ``lang``.

    Each bin holds the median of its share over all documents of the language that are long
    enough to compare, so that even many bad texts do not move it.  Every task adds up its own
    counts, so the shuffle and the driver see a few thousand numbers a language at most,
    however large the corpus is.
    """
    found = docs.select(docs[lang].cast("string").alias("lang"), docs[text].cast("string").alias("text"))
    common = _common_words(found, rules)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares = _Shares(common, rules)
        for batch in batches:
            for name, value in zip(batch.column("lang").to_pylist(), utf8(batch.column("text"))):
                shares.add(value, name)
        rows = [
            (name, kind, int(bin_), int(step), int(seen[bin_, step]))
            for name, both in shares.seen.items()
            for kind, seen in enumerate(both)
            for bin_, step in zip(*np.nonzero(seen))
        ]
        names = ["lang", "kind", "bin", "step", "n"]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(names, row)) for row in rows],
            pa.schema(list(zip(names, (pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int64())))),
        )

    counted = found.mapInArrow(count, "lang string, kind int, bin int, step int, n long")
    total = defaultdict(_no_shares)
    for row in counted.groupBy("lang", "kind", "bin", "step").agg(F.sum("n").alias("n")).collect():
        total[row["lang"]][row["kind"]][row["bin"], row["step"]] = row["n"]
    return {
        name: (_median_shares(chars, rules.min_texts), _median_shares(words, rules.min_texts), common.get(name, []))
        for name, (chars, words) in total.items()
    }


class _Judge:
    """Measures one text after another against the references."""

    def __init__(self, references: Reference, rules: Rules):
        self.references, self.rules = references, rules
        self.common = {name: _Common(words) for name, (_, usual, words) in references.items() if usual.any()}
        # Languages that a text without any of their common words would not pass for.
        none = np.eye(_COMMON_WORDS + 1)[-1]
        self.telling = [name for name in self.common if distance(none, references[name][1]) > rules.max_word_distance]

    def distances(self, chars: np.ndarray, hashes: np.ndarray, lang: str | None) -> tuple[float, float]:
        """How far letters and words lie from a language; 0 for what it has no reference of."""
        if lang not in self.references:
            return 0.0, 0.0
        letters, words, _ = self.references[lang]
        return distance(chars, letters), distance(self.common[lang].counts(hashes), words) if lang in self.common else 0.0

    def measure(self, value: bytes, lang: str | None) -> tuple:
        rules = self.rules
        words = value.split()
        hashes = _word_hashes(words)
        lines = [line for line in value.split(b"\n") if line.strip(_SPACES)]
        chars = _char_counts(value)
        repeated = repeated_words(hashes)
        failed = len(words) < rules.min_words or 100 * repeated > rules.max_repeated * len(words)
        near = self.distances(chars, hashes, lang)
        limit = word_limit(len(words), rules)
        if near[1] > limit:
            # The language may be given wrong, so the nearest one counts.
            near = min([near, *(self.distances(chars, hashes, name) for name in self.telling)], key=sum)
        kept = not failed
        if chars.sum() >= rules.min_chars and near[0] > rules.max_char_distance:
            kept = False
        if len(words) >= rules.min_compared_words and near[1] > limit:
            kept = False
        return (
            len(words),
            int(chars.sum() - chars[3]),
            len(value) - len(value.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)),
            repeated,
            failed,
            kept,
            near[0],
            near[1],
        )


RESULTS = StructType([
    *[StructField(n, LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
    StructField("base_failed", BooleanType()),
    StructField("kept", BooleanType()),
    StructField("char_distance", DoubleType()),
    StructField("word_distance", DoubleType()),
])
_ARROW = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2


def judge(
    docs: DataFrame, references: Reference, rules: Rules = Rules(), key: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Measures and verdict of every row: ``key`` and the columns of ``RESULTS``.

    A null text counts as empty and fails; a text whose language is null or has no reference is
    held to the plain rules only, with distances of 0; repeated rows give repeated results; other
    columns are ignored.
    """
    pruned = docs.select(
        docs[key].alias("key"), docs[text].cast("string").alias("text"), docs[lang].cast("string").alias("lang")
    )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judged = _Judge(references, rules)
        for batch in batches:
            rows = [judged.measure(t, n) for t, n in zip(utf8(batch.column("text")), batch.column("lang").to_pylist())]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(_ARROW), _ARROW)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *columns], names=[key, *RESULTS.names])

    return pruned.mapInArrow(apply, StructType([docs.schema[key], *RESULTS]))


def keep_good(docs: DataFrame, rules: Rules = Rules(), text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns and in one pass after learning."""
    references = learn_references(docs, rules, text, lang)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judged = _Judge(references, rules)
        for batch in batches:
            langs = batch.column(lang).cast(pa.string()).to_pylist()
            kept = [judged.measure(t, n)[6] for t, n in zip(utf8(batch.column(text)), langs)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(apply, docs.schema)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of every document, against references learned from all of them."""
    docs = read_table(spark, source_dir, "documents")
    return judge(docs, learn_references(docs))
