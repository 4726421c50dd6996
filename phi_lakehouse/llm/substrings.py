"""Exact substring deduplication: later copies of every repeated stretch of 50 bytes.

Texts are cut by prefix-free parsing.  A rolling hash runs over them, and where its smallest
value within 50 bytes changes, a phrase ends and the next one begins.  Phrases overlap by 49
bytes, so every 50-byte string lies within exactly one phrase, and equal strings lie in
phrases with the same trigger.  The 50-byte strings of the distinct phrases therefore stand
for those of the whole corpus, and repeated text is looked at once.  They are grouped by a hash
instead of by suffix arrays of phrases and parse: only equality over 50 bytes matters here, not
the order of suffixes, and phrases with one trigger can be grouped apart from all others.

Three steps work on blocks of documents, which have a fixed size in bytes.  First, blocks
tell which triggers they have; only those that two documents share matter further.  Next,
each block sends its distinct phrases with such triggers, and the strings of phrases with
one trigger are grouped by their hashes to find the smallest document of each 50-byte string.  Last,
each block deletes what it has from smaller documents.  However often the corpus repeats a
passage, a block sends it once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from phi_lakehouse.llm.batches import read_table, utf8

LENGTH = 50
#: Bytes that the rolling hash covers.
_ROLLING = 16
_BLOCK_BYTES = 4 << 20
_NO_ID = np.iinfo(np.int64).max
_MIX = [np.uint64(int(x) | 1) for x in np.random.default_rng(50).integers(1, 2**62, 8)]


def _words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number (zeros beyond the end)."""
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    out = np.empty(len(text) // 8 * 8 + 8, np.uint64)
    for shift in range(8):
        out[shift::8] = np.frombuffer(padded, np.uint64, len(out) // 8, shift)
    return out[: len(text)]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX[0]
    return values ^ (values >> np.uint64(29))


class Parse:
    """The phrases of several texts, one after another in ``text``.

    Phrase ``i`` holds the 50-byte strings that start at ``start[i]`` to ``end[i] - 1``; they
    lie in document ``doc[i]``, and ``trigger[i]`` is the same for equal strings.
    """

    def __init__(self, texts: list[bytes]):
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        n = len(self.text) - LENGTH + 1
        if n < 1:
            self.start = self.end = self.doc = np.zeros(0, np.int64)
            self.trigger = np.zeros(0, np.uint64)
            return
        eight = _words_at(self.text)
        rolling = _mixed(eight[:-8] * _MIX[1] + (eight[8:] ^ (eight[8:] >> np.uint64(31))) * _MIX[2])[: len(self.text) - _ROLLING + 1]
        least, width, reach = rolling, 1, LENGTH - _ROLLING + 1
        while width < reach:  # smallest of the next ``width`` hashes, twice as many each time
            step = min(width, reach - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        new = np.empty(n, bool)
        new[0] = True
        np.not_equal(least[1:], least[:-1], out=new[1:])
        # Strings that reach into the next document are cut off by phrase ends of their own.
        inner = self.bounds[1:-1]
        for edge in (inner, np.maximum(inner - LENGTH + 1, 0)):
            new[edge[edge < n]] = True
        start = np.flatnonzero(new)
        end = np.append(start[1:], n)
        doc = np.searchsorted(self.bounds, start, side="right") - 1
        whole = end - 1 + LENGTH <= self.bounds[doc + 1]
        self.start, self.end, self.doc = start[whole], end[whole], doc[whole]
        self.trigger = _mixed(least[self.start])

    def phrase(self, i: int) -> bytes:
        return self.text[self.start[i] : self.end[i] + LENGTH - 1].tobytes()


def _smallest_docs(parse: Parse, ids: np.ndarray, chosen: np.ndarray) -> tuple[dict[bytes, int], list[bytes]]:
    """Of the chosen phrases: the smallest document id of each distinct one, and all of them."""
    phrases = [parse.phrase(i) for i in chosen]
    smallest: dict[bytes, int] = {}
    for phrase, doc in zip(phrases, ids[parse.doc[chosen]].tolist()):
        if smallest.get(phrase, _NO_ID) >= doc:
            smallest[phrase] = doc
    return smallest, phrases


def _read_block(table: pa.Table) -> tuple[np.ndarray, list[bytes], Parse]:
    # A fixed order, so that a repeated task finds the same.
    rows = sorted(
        ((_NO_ID if i is None else i, t) for i, t in zip(table.column("id").to_pylist(), utf8(table.column("text").combine_chunks()))),
    )
    texts = [t for _, t in rows]
    return np.array([i for i, _ in rows], np.int64), texts, Parse(texts)


def _shared_in_block(trigger: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct triggers, and whether two documents of the block have each."""
    order = np.lexsort((doc, trigger))
    values, places = np.unique(trigger[order], return_index=True)
    if not len(values):
        return values, np.zeros(0, bool)
    docs = doc[order]
    last = np.append(places[1:], len(docs)) - 1
    return values, docs[places] != docs[last]


def _packed(rows: list[dict], schema: list[tuple[str, pa.DataType]]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(schema))


_TRIGGERS = [("bucket", pa.int64()), ("block", pa.int64()), ("triggers", pa.binary())]
_PHRASES = [("bucket", pa.int64()), ("block", pa.int64()), ("triggers", pa.binary()), ("docs", pa.binary()), ("lengths", pa.binary()), ("phrases", pa.binary())]
_COPIES = [("block", pa.int64()), ("triggers", pa.binary()), ("phrases", pa.binary()), ("starts", pa.binary()), ("ends", pa.binary())]


def _by_bucket(trigger: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of the triggers of each bucket."""
    bucket = (trigger % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order])) + 1
    for places in np.split(order, edges) if len(order) else []:
        yield int(bucket[places[0]]), places


def _send_triggers(buckets: int) -> Callable[[pa.Table], pa.Table]:
    def send(table: pa.Table) -> pa.Table:
        _, _, parse = _read_block(table)
        block = table.column("block")[0].as_py()
        values, several = _shared_in_block(parse.trigger, parse.doc)
        twice = np.concatenate([values, values[several]])
        # Half of the bits do: a false match only makes a phrase travel in vain.
        return _packed(
            [
                {"bucket": b, "block": block, "triggers": (twice[at] >> np.uint64(32)).astype(np.uint32).tobytes()}
                for b, at in _by_bucket(twice, buckets)
            ],
            _TRIGGERS,
        )

    return send


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the sorted known ones; quickest for sorted values."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _find_shared(table: pa.Table) -> pa.Table:
    sent = [np.frombuffer(t, np.uint32) for t in table.column("triggers").to_pylist()]
    every = np.sort(np.concatenate(sent))
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    rows = [
        {"bucket": bucket, "block": block, "triggers": np.unique(own[_among(own, shared)]).tobytes()}
        for bucket, block, own in zip(table.column("bucket").to_pylist(), table.column("block").to_pylist(), sent)
    ]
    return _packed([r for r in rows if r["triggers"]], _TRIGGERS)


def _send_phrases(buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def send(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not table.num_rows or not shared.num_rows:
            return _packed([], _PHRASES)
        ids, _, parse = _read_block(table)
        block = table.column("block")[0].as_py()
        known = np.sort(np.concatenate([
            np.frombuffer(t, np.uint32).astype(np.uint64) | np.uint64(b << 32)
            for b, t in zip(shared.column("bucket").to_pylist(), shared.column("triggers").to_pylist())
        ]))
        told = (parse.trigger % np.uint64(buckets)) << np.uint64(32) | parse.trigger >> np.uint64(32)
        matters = np.flatnonzero(_among(told, known))
        rows = []
        for bucket, at in _by_bucket(parse.trigger[matters], buckets):
            chosen = matters[at]
            smallest, phrases = _smallest_docs(parse, ids, chosen)
            if smallest:
                trigger = dict(zip(phrases, parse.trigger[chosen].tolist()))
                rows.append({
                    "bucket": bucket, "block": block,
                    "triggers": np.array([trigger[p] for p in smallest], np.uint64).tobytes(),
                    "docs": np.array(list(smallest.values()), np.int64).tobytes(),
                    "lengths": np.array([len(p) for p in smallest], np.int32).tobytes(), "phrases": b"".join(smallest),
                })
        return _packed(rows, _PHRASES)

    return send


def _find_copies(table: pa.Table) -> pa.Table:
    """Sorts the 50-byte strings of all phrases of a bucket; tells each block which of its
    phrases' strings a smaller document has."""
    docs = [np.frombuffer(d, np.int64) for d in table.column("docs").to_pylist()]
    lengths = [np.frombuffer(n, np.int32) for n in table.column("lengths").to_pylist()]
    source = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    doc, length = np.concatenate(docs), np.concatenate(lengths).astype(np.int64)
    trigger = np.frombuffer(b"".join(table.column("triggers").to_pylist()), np.uint64)
    joined = b"".join(table.column("phrases").to_pylist())
    begins = np.concatenate([[0], np.cumsum(length)])
    eight = _words_at(np.frombuffer(joined, np.uint8))
    strings = length - LENGTH + 1
    first = np.concatenate([[0], np.cumsum(strings)])
    phrase = np.repeat(np.arange(len(doc)), strings)
    at = begins[phrase] + np.arange(first[-1]) - first[phrase]
    # Two independent halves of a hash over all 50 bytes put equal strings side by side.
    halves = []
    for half in (1, 2):
        value = np.full(len(at), half, np.uint64)
        for place in (*range(0, LENGTH - 8, 8), LENGTH - 8):
            value = _mixed(value * _MIX[half + 2] + eight[at + place])
        halves.append(value)
    order = np.lexsort((halves[1], halves[0]))
    a, b = halves[0][order], halves[1][order]
    new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
    smallest = np.minimum.reduceat(doc[phrase[order]], np.flatnonzero(new))
    copied = np.empty(len(at), bool)
    copied[order] = smallest[np.cumsum(new) - 1] < doc[phrase[order]]
    # Runs of copied strings within each phrase.
    edge = np.zeros(len(at) + 1, bool)
    edge[first] = True
    before = np.concatenate([[False], copied[:-1]])
    starts = np.flatnonzero(copied & (~before | edge[:-1]))
    after = np.concatenate([copied[1:], [False]])
    ends = np.flatnonzero(copied & (~after | edge[1:])) + 1
    owner = phrase[starts]
    blocks, rows = table.column("block").to_pylist(), []
    for s in np.unique(source[owner]):
        mine = source[owner] == s
        own = owner[mine]
        phrases = [joined[begins[p] : begins[p + 1]] for p in own]
        rows.append({
            "block": blocks[s], "triggers": trigger[own].tobytes(),
            "phrases": np.array([xxh3_64_intdigest(p) for p in phrases], np.uint64).tobytes(),
            "starts": (starts[mine] - first[own]).astype(np.int64).tobytes(),
            "ends": (ends[mine] - first[own]).astype(np.int64).tobytes(),
        })
    return _packed(rows, _COPIES)


def _covered(parse: Parse, ids: np.ndarray, copies: pa.Table) -> np.ndarray:
    """Which bytes of the block lie in a 50-byte string of a smaller document."""
    told = {
        name: np.frombuffer(b"".join(copies.column(name).to_pylist()), kind)
        for name, kind in (("triggers", np.uint64), ("phrases", np.uint64), ("starts", np.int64), ("ends", np.int64))
    }
    values, several = _shared_in_block(parse.trigger, parse.doc)
    chosen = np.flatnonzero(_among(parse.trigger, np.unique(np.concatenate([values[several], told["triggers"]]))))
    smallest, phrases = _smallest_docs(parse, ids, chosen)
    spans: dict[int, list[tuple[int, int]]] = {}
    for phrase, start, end in zip(told["phrases"].tolist(), told["starts"].tolist(), told["ends"].tolist()):
        spans.setdefault(phrase, []).append((start, end))
    spans_of = {phrase: spans.get(xxh3_64_intdigest(phrase), []) for phrase in smallest}
    change = np.zeros(len(parse.text) + 1, np.int64)
    for i, phrase, doc in zip(chosen.tolist(), phrases, ids[parse.doc[chosen]].tolist()):
        begin = int(parse.start[i])
        whole = [(0, int(parse.end[i]) - begin)]
        for start, end in whole if smallest[phrase] < doc else spans_of[phrase]:
            change[begin + start] += 1
            change[begin + end + LENGTH - 1] -= 1
    return np.cumsum(change[:-1]) > 0


_RESULT = [("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]


def _delete(table: pa.Table, copies: pa.Table) -> pa.Table:
    if not table.num_rows:
        return _packed([], _RESULT)
    ids, texts, parse = _read_block(table)
    gone = _covered(parse, ids, copies)
    rows = []
    for i, (doc, text) in enumerate(zip(ids.tolist(), texts)):
        mask = gone[parse.bounds[i] : parse.bounds[i + 1]]
        removed = int(mask.sum())
        spans = int(mask[:1].sum() + (mask[1:] & ~mask[:-1]).sum()) if removed else 0
        kept = np.frombuffer(text, np.uint8)[~mask].tobytes() if removed else text
        rows.append((None if doc == _NO_ID else doc, len(text), removed, spans, kept))
    return pa.Table.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), _RESULT)], names=[n for n, _ in _RESULT])


def delete_repeated_substrings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of every text without the 50-byte strings that smaller documents have.

    Returns ``key`` (a whole number), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal deleted
    runs) and ``kept`` (the remaining bytes, which may begin or end within a character).
    Strings are judged on the texts as they came and never reach across documents.  A null
    text is empty.  A null key counts as larger than all others; rows with one key do not
    delete each other's text.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length(docs[text])), F.lit(0))).first()[0]
    blocks = size // _BLOCK_BYTES + 1
    rows = docs.select(
        docs[key].cast("long").alias("id"), docs[text].cast("string").alias("text"),
        F.pmod(F.xxhash64(docs[key], docs[text]), F.lit(blocks)).cast("long").alias("block"),
    )
    block, bucket = rows.groupBy("block"), "bucket long, block long, "
    triggers = block.applyInArrow(_send_triggers(blocks), bucket + "triggers binary")
    shared = triggers.groupBy("bucket").applyInArrow(_find_shared, bucket + "triggers binary")
    phrases = block.cogroup(shared.groupBy("block")).applyInArrow(
        _send_phrases(blocks), bucket + "triggers binary, docs binary, lengths binary, phrases binary"
    )
    copies = phrases.groupBy("bucket").applyInArrow(
        _find_copies, "block long, triggers binary, phrases binary, starts binary, ends binary"
    )
    left = block.cogroup(copies.groupBy("block")).applyInArrow(
        _delete, "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return left.withColumnRenamed("id", key)


def document_substrings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deleted bytes and runs of every document, and a digest of what is left."""
    left = delete_repeated_substrings(read_table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
