"""Collocations: phrases of two or three words that stand together far more often than chance.

Phrases are counted length by length.  A phrase can only be common if both phrases that it
holds, one word shorter, are common, so each pass counts only what the pass before leaves
possible.  What is common is told by a bitmap of fixed size; a false hit in it costs a needless
count and changes no result.

Within a task, a burstable trie counts: phrases are packed word ids, held in tables that fall
apart by the next digits of the ids once they grow large.  When the trie is full, its largest
subtrees are written out as sorted runs.  The runs of all tasks are merged by phrase, since one
first word may begin a large share of all phrases.  Most phrases are rare, so there are nearly as
many counts as words; they travel in parcels, one for each share of the phrases, and not as rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phi_lakehouse.llm.batches import read_table, saved, slices, utf8

_ID_BITS = 21
_DIGIT_BITS = 7
#: Words and bytes of words that a task tells apart before it starts its list anew.
_WORDS = (1 << _ID_BITS) - 1
_WORD_BYTES = 1 << 26
#: Size of the bitmap of common phrases: 16 MB, whatever the size of the data.
_BITS = 1 << 27
_BUCKET = 1 << 15
_MIX = 1_000_003
#: Shares that a language's phrases are ranked in.
_SHARES = 256
#: Shares that phrases are counted in, and phrases that are dealt to them at a time.
_PARCELS = 512
_DEALT = 1 << 19
_PARCEL_NAMES = ["share", "lang", "phrases", "counts"]

#: Lower-cases A-Z; ends of pieces become a full stop, which no word can hold, and tabs a space.
_PLAIN = bytes(ord(".") if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in bytes(range(256)).lower())
_END = 0


@dataclass(frozen=True)
class Settings:
    """What counts as a collocation."""

    least: int = 10  # occurrences of a phrase
    hidden_percent: int = 50  # a phrase is dropped if a longer one makes up this share of it
    top: int = 2000  # of each language
    burst: int = 100_000  # phrases in one table before it falls apart
    held: int = 3_000_000  # phrases that a task holds before it writes some out


Run = tuple[np.ndarray, np.ndarray]


def _merged(runs: list[Run]) -> Run:
    """One sorted run of distinct phrases with their counts."""
    phrases, counts = (np.concatenate(columns) for columns in zip(*runs))
    order = np.argsort(phrases, kind="stable")
    phrases, counts = phrases[order], counts[order]
    starts = np.flatnonzero(np.diff(phrases, prepend=-1))
    return phrases[starts], np.add.reduceat(counts, starts) if len(starts) else counts


class PhraseTrie:
    """Counts of packed phrases, in tables under a trie of their word ids' digits.

    A table is a list of sorted runs.  When it fills up, its runs are merged, and if it is still
    too large, it falls apart by the next digit.
    """

    def __init__(self, burst: int = Settings.burst) -> None:
        self.burst = burst
        self.root: list[Run] | dict = []
        self.size = 0

    def add(self, phrases: np.ndarray) -> None:
        """Counts every phrase of an array."""
        if len(phrases):
            self.root = self._add(self.root, np.unique(phrases, return_counts=True), 3 * _ID_BITS - _DIGIT_BITS)

    def _add(self, node: list[Run] | dict, run: Run, shift: int) -> list[Run] | dict:
        if isinstance(node, dict):
            return self._dealt(node, run, shift)
        node.append(run)
        self.size += len(run[0])
        held = sum(len(phrases) for phrases, _ in node)
        if held <= 2 * self.burst:
            return node
        whole = _merged(node)
        if len(whole[0]) <= self.burst or shift < 0:
            self.size += len(whole[0]) - held
            return [whole]
        self.size -= held
        return self._dealt({}, whole, shift)

    def _dealt(self, children: dict, run: Run, shift: int) -> dict:
        phrases, counts = run
        prefix = phrases >> shift
        starts = np.flatnonzero(np.diff(prefix, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(phrases)]):
            child = int(prefix[start])
            children[child] = self._add(children.get(child, []), (phrases[start:end], counts[start:end]), shift - _DIGIT_BITS)
        return children

    def _runs(self, node: list[Run] | dict) -> list[Run]:
        return node if isinstance(node, list) else [run for child in node.values() for run in self._runs(child)]

    def take_largest(self, keep: int) -> Iterator[Run]:
        """Removes the largest subtrees until ``keep`` phrases are left at most; gives each one as
        a sorted run."""
        subtrees = self.root if isinstance(self.root, dict) else {0: self.root}
        sizes = {child: sum(len(phrases) for phrases, _ in self._runs(node)) for child, node in subtrees.items()}
        for child in sorted(sizes, key=lambda c: -sizes[c]):
            if self.size <= keep:
                return
            self.size -= sizes[child]
            yield _merged(self._runs(subtrees.pop(child)))
        self.root = []


class _Words(dict):
    """Ids of words in the order in which they come, from 1; 0 is the end of a piece."""

    def __init__(self) -> None:
        super().__init__({b".": _END})
        self.bytes = 0
        self.codes = np.zeros(1, np.int64)
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = found = len(self)
        self.bytes += len(word)
        self.new.append(word)
        return found

    def ids(self, texts: list[bytes]) -> np.ndarray:
        """The ids of all words of the texts and of the ends of their pieces, in order."""
        words = b".".join(texts).translate(_PLAIN).replace(b".", b" . ").split()
        ids = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        self.codes = np.concatenate([self.codes, np.fromiter(map(crc32, self.new), np.int64, len(self.new))])
        self.new.clear()
        return ids


def _common_bits(phrases: DataFrame) -> bytes:
    """A bitmap of the hashes of the column ``phrase``; its size is fixed."""
    start = F.lit(0).cast("long")
    code = F.aggregate(F.split("phrase", " "), start, lambda h, w: (h * _MIX + F.crc32(w.cast("binary"))) % _BITS)
    chunks = (
        phrases.select(code.alias("code"))
        .groupBy(F.floor(F.col("code") / _BUCKET).cast("int").alias("chunk"))
        .agg(F.bitmap_construct_agg(F.col("code") % _BUCKET).alias("bits"))
        .collect()
    )
    bits = bytearray(_BITS // 8)
    for chunk in chunks:
        at = chunk["chunk"] * _BUCKET // 8
        bits[at : at + len(chunk["bits"])] = chunk["bits"]
    return bytes(bits)


def _parcels(texts: DataFrame, length: int, shorter: DataFrame | None, settings: Settings) -> DataFrame:
    """Each task's counts of the phrases of ``length`` words whose two shorter phrases may be in
    ``shorter``, by language: one row holds many phrases of one ``share``.  For single words, the
    empty phrase counts all words."""
    common = None if shorter is None else texts.sparkSession.sparkContext.broadcast(_common_bits(shorter))

    def chosen(words: _Words, ids: np.ndarray) -> np.ndarray:
        n = len(ids) - length + 1
        whole = np.ones(max(n, 0), bool)
        packed = np.zeros(max(n, 0), np.int64)
        for i in range(length if n > 0 else 0):
            here = ids[i : i + n]
            whole &= here != _END
            packed |= here << (_ID_BITS * (2 - i))
        if common is not None and n > 0:
            codes, code = words.codes[ids], np.zeros(n + 1, np.int64)
            for i in range(length - 1):
                code = (code * _MIX + codes[i : i + n + 1]) % _BITS
            known = np.frombuffer(common.value, np.uint8)[code >> 3] >> (code & 7).astype(np.uint8) & 1
            whole &= (known[:-1] & known[1:]).astype(bool)
        return packed[whole]

    def dealt(lang: str, words: _Words, listed: pa.Array, phrases: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        each = [phrases >> (_ID_BITS * (2 - i)) & _WORDS for i in range(length)]
        share = np.zeros(len(phrases), np.int64)
        for ids in each:
            share = (share * _MIX + words.codes[ids]) % _BITS
        share = (share % _PARCELS).astype(np.int16)
        order = np.argsort(share, kind="stable")
        taken = [listed.take(pa.array(ids[order])) for ids in each]
        joined = pc.binary_join_element_wise(*taken, b" ") if length > 1 else taken[0]
        starts = np.flatnonzero(np.diff(share[order], prepend=-1))
        bounds = np.append(starts, len(phrases)).astype(np.int32)
        # No word holds a line feed.
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), joined), b"\n")
        packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds * np.int32(8)), pa.py_buffer(counts[order])])
        names = pa.array([lang] * len(starts), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(share[order][starts].astype(np.int32)), names, texts, packed], names=_PARCEL_NAMES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, tries, totals = _Words(), defaultdict(lambda: PhraseTrie(settings.burst)), Counter()

        def take(keep: int) -> Iterator[pa.RecordBatch]:
            listed = pa.array(list(words), pa.binary())
            for lang in sorted(tries, key=lambda name: -tries[name].size):
                others = sum(trie.size for trie in tries.values()) - tries[lang].size
                runs = list(tries[lang].take_largest(max(keep - others, 0)))
                phrases, counts = (np.concatenate(columns) for columns in zip(*runs)) if runs else ((), ())
                for at in range(0, len(phrases), _DEALT):
                    yield dealt(lang, words, listed, phrases[at : at + _DEALT], counts[at : at + _DEALT])

        for batch in slices(batches, 1000):
            by_lang = defaultdict(list)
            for lang, text in zip(batch.column("lang").to_pylist(), utf8(batch.column("text"))):
                by_lang[lang].append(text)
            for lang, held in by_lang.items():
                ids = words.ids(held)
                totals[lang] += int((ids != _END).sum())
                tries[lang].add(chosen(words, ids))
            if sum(trie.size for trie in tries.values()) > settings.held:
                yield from take(settings.held // 2)
            if len(words) > _WORDS // 2 or words.bytes > _WORD_BYTES:
                yield from take(0)
                words = _Words()
        yield from take(0)
        if length == 1:
            for lang, total in totals.items():
                rows = [pa.array([0], pa.int32()), pa.array([lang], pa.string()), pa.array([b""]), pa.array([np.int64(total).tobytes()])]
                yield pa.RecordBatch.from_arrays(rows, names=_PARCEL_NAMES)

    return texts.mapInArrow(count, "share int, lang string, phrases binary, counts binary")


def _count_length(texts: DataFrame, length: int, shorter: DataFrame | None, settings: Settings) -> DataFrame:
    """Counts of the common phrases of ``length`` words, by language."""

    def add_up(share: pa.Table) -> pa.Table:
        """The counts of one share of the phrases, without rare ones."""
        share = share.combine_chunks()
        phrases = pc.split_pattern(share["phrases"], b"\n").combine_chunks()
        langs = share["lang"].combine_chunks().dictionary_encode()
        of = pc.list_parent_indices(phrases)
        counts = np.frombuffer(b"".join(share["counts"].to_pylist()), np.int64)
        rows = pa.table({"lang": langs.indices.take(of), "phrase": pc.list_flatten(phrases), "n": counts})
        summed = rows.group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
        summed = summed.filter(pc.greater_equal(summed["n_sum"], settings.least))
        return pa.table({"lang": langs.dictionary.take(summed["lang"]), "phrase": summed["phrase"], "n": summed["n_sum"]})

    summed = _parcels(texts, length, shorter, settings).groupBy("share").applyInArrow(add_up, "lang string, phrase binary, n long")
    return summed.withColumn("phrase", F.col("phrase").cast("string"))


def common_phrases(docs: DataFrame, settings: Settings = Settings(), text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of all phrases of one to three words that occur
    ``settings.least`` times within pieces of text, and the empty phrase, which counts all words.

    A null text is empty, a null language is ``und``, and repeated rows count again.
    """
    texts = docs.select(F.coalesce(docs[lang].cast("string"), F.lit("und")).alias("lang"), docs[text].cast("string").alias("text"))
    found = shorter = None
    for length in (1, 2, 3):
        counted = _count_length(texts, length, shorter, settings)
        shorter = saved(counted.withColumn("words", F.when(F.col("phrase") == "", 0).otherwise(length)))
        found = shorter if found is None else found.union(shorter)
    return found


def _part(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, settings: Settings = Settings(), text: str = "text", lang: str = "lang") -> DataFrame:
    """The strongest collocations of every language, ranked from 1.

    A phrase that occurs ``a`` times is cut in two wherever it can be; with ``l`` and ``r``
    occurrences of the parts, its score is the least ``a * a / (l * r)``, in millionths.  Phrases
    that mostly occur within a longer one are left out.  Ties go to more occurrences, then to
    the alphabet.  An empty table has no phrases.
    """
    counts = common_phrases(docs, settings, text, lang)
    known = counts.select("lang", "phrase", "n")
    phrases = counts.where("words > 1").withColumn("split", F.split("phrase", " "))
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "split", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    size = F.size("split")
    halves = cuts.withColumn("left", _part(F.col("split"), 1, F.col("k"))).withColumn("right", _part(F.col("split"), F.col("k") + 1, size - F.col("k")))
    # Products may pass 64 bits, so they are exact decimals.
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    scored = (
        halves.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .withColumn("above", exact("a") * exact("a") * F.lit(1_000_000))
        .withColumn("below", exact("l") * exact("r"))
        .withColumn("score", F.expr("above div below"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inner = F.array(_part(F.col("split"), 1, 2), _part(F.col("split"), 2, 2))
    longer = phrases.where("words = 3").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    hidden = F.coalesce(100 * F.col("longer") >= settings.hidden_percent * F.col("a"), F.lit(False))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    totals = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    return (
        scored.join(longer, ["lang", "phrase"], "left")
        .where(~hidden)
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        # First the best of every share of a language, so that no task ranks all of its phrases.
        .withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(_SHARES)))
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*best)))
        .where(F.col("rank") <= settings.top)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
        .where(F.col("rank") <= settings.top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
    )


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest collocations of every language of the table ``documents``."""
    return collocations(read_table(spark, source_dir, "documents"))
