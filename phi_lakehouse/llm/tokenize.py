"""Byte-level BPE: texts to token ids and back.

Most pieces of text are short.  Those that a batch of texts brings anew are merged together:
pieces of one length are the rows of a matrix, and each step merges the pair of least rank in
every row.

That takes too many steps for long pieces.  A token sequence is the BPE encoding of its bytes
exactly if every two neighbours are the encoding of their own concatenation.  So a long piece
is encoded by taking the longest token at each place, checking it against its neighbour to the
left, and falling back to shorter tokens, or one token back, where the two would have merged
differently.  Which neighbours go together is remembered, and no place is tried again once it
failed, so the work grows linearly with the text.

Tokens are matched by an Aho-Corasick automaton.  It works on strings, so every byte stands
for the Latin-1 character of the same number.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from phi_lakehouse.llm.batches import read_table, slices

#: How the public byte-level vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Stretches that no piece of ``PATTERN`` reaches beyond: a word with its punctuation and the
#: space before it, or other white space.  (Python counts four control characters as white
#: space that Unicode does not.)
_STRETCH = re.compile(
    r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+"
)

_NONE = -1


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line), ordered by rank."""
    with open(path, "rb") as file:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    return [ranked[rank] for rank in range(len(ranked))]


class Encoder:
    """Encodes pieces of text with a fixed list of tokens, where the rank is the id."""

    #: Encoded stretches that are kept for their next use; beyond, only those in use stay.
    REMEMBERED = 150_000
    #: Characters of the longest stretch that is kept.
    KEPT_LENGTH = 40
    #: Bytes of the longest piece that is merged together with others.
    SHORT = 48

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ids = {token: i for i, token in enumerate(tokens)}
        self.sizes = [len(token) for token in tokens]
        self.pieces = regex.compile(PATTERN)
        self.matcher = ahocorasick.Automaton()
        for i, token in enumerate(tokens):
            self.matcher.add_word(token.decode("latin-1"), i)
        self.matcher.make_automaton()
        #: The two tokens whose merge made a token, and the longest other token it begins with.
        self.halves = [self._halves(token) for token in tokens]
        self.shorter = [self._shorter(token) for token in tokens]
        self.goes_with = lru_cache(maxsize=60_000)(self._goes_with)
        self.known: dict[str, bytes] = {}
        self.of_byte = np.array([self.ids.get(bytes([b]), _NONE) for b in range(256)])
        #: Every two tokens that make up a third one, as one number, in order; and that token.
        pairs = sorted(self._pairs())
        self.pairs, self.made = np.array([*pairs, (np.iinfo(np.int64).max, len(tokens))]).T.copy()

    def _shorter(self, token: bytes) -> int:
        return next((self.ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), _NONE)

    def _halves(self, token: bytes) -> tuple[int, int]:
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranks = [self.ids.get(a + b, len(self.ids)) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (self.ids[parts[0]], self.ids[parts[1]]) if len(parts) == 2 and all(p in self.ids for p in parts) else (_NONE, _NONE)

    def _pairs(self) -> Iterator[tuple[int, int]]:
        for made, token in enumerate(self.tokens):
            for n in range(1, len(token)):
                left, right = self.ids.get(token[:n]), self.ids.get(token[n:])
                if left is not None and right is not None:
                    yield left * len(self.tokens) + right, made

    def _goes_with(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their bytes are merged by rank.

        Goes back in time from the finished tokens: at each step the one that was made last
        falls into its halves.  If the two that touch could have merged before that, they did.
        Of equal ranks the leftmost pair merges first.
        """
        until = len(self.tokens)
        while True:
            merged = self.ids.get(self.tokens[left] + self.tokens[right])
            if merged is not None and merged < until:
                return False
            inner_left, inner_right = self.halves[left][1], self.halves[right][0]
            if inner_left == inner_right == _NONE:
                return True
            if inner_right == _NONE or inner_left != _NONE and left > right:
                until, left = left, inner_left
            else:
                until, right = right + 1, inner_right

    def encode_piece(self, piece: bytes) -> list[int]:
        """The token ids of one piece."""
        whole = self.ids.get(piece)
        if whole is not None:
            return [whole]
        size, shorter, goes_with = self.sizes, self.shorter, self.goes_with
        # Matches come by their last byte, so the longest one of each start comes last.
        longest = [_NONE] * (len(piece) + 1)
        for end, match in self.matcher.iter(piece.decode("latin-1")):
            longest[end + 1 - size[match]] = match
        dead = bytearray(len(piece) + 1)
        out = [_NONE]
        at, token, last = 0, longest[0], _NONE
        while at < len(piece):
            while token >= 0 and (dead[at + size[token]] or last >= 0 and not goes_with(last, token)):
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at += size[token]
                token, last = longest[at], token
            elif last >= 0:
                dead[at] = 1
                token = out.pop()
                at -= size[token]
                last = out[-1]
            else:
                raise ValueError(f"no tokens make up {piece!r}")
        return out[1:]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each two tokens make up, or the number of tokens if there is none."""
        wanted = left * len(self.tokens) + right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.made[at], len(self.tokens))

    def _merge(self, pieces: list[str]) -> None:
        """Adds the token ids of pieces, of one number of bytes, to those that are known."""
        none = len(self.tokens)
        parts = self.of_byte[np.frombuffer("".join(pieces).encode("utf-8"), np.uint8).reshape(len(pieces), -1)]
        if (parts == _NONE).any():
            raise ValueError("no tokens make up some bytes")
        # The rank of each part with the next one; the last part has none.
        ranks = np.full(parts.shape, none)
        ranks[:, :-1] = self._ranks(parts[:, :-1], parts[:, 1:])
        rows = np.arange(len(pieces))
        while len(rows):
            at = ranks.argmin(axis=1)
            made = ranks[np.arange(len(rows)), at]
            done = made == none
            if done.any():
                packed, size = parts[done].astype("<u4").tobytes(), 4 * parts.shape[1]
                ids = [packed[i : i + size] for i in range(0, len(packed), size)]
                self.known.update(zip(map(pieces.__getitem__, rows[done].tolist()), ids))
                rows, parts, ranks, at, made = (kept[~done] for kept in (rows, parts, ranks, at, made))
            if not len(rows):
                return
            # Every row left loses one part.
            each, width = np.arange(len(rows)), parts.shape[1] - 1
            parts[each, at] = made
            stays = np.ones(parts.shape, bool)
            stays[each, at + 1] = False
            parts, ranks = parts[stays].reshape(-1, width), ranks[stays].reshape(-1, width)
            ranks[each, at] = none
            for left in (at - 1, at):
                inside = np.flatnonzero((left >= 0) & (left < width - 1))
                left = left[inside]
                ranks[inside, left] = self._ranks(parts[inside, left], parts[inside, left + 1])

    def _learn(self, stretches: Collection[str]) -> None:
        """Adds the token ids of new stretches to those that are known."""
        # A word with the space before it is one piece.
        words = {s for s in stretches if s.removeprefix(" ").isalpha()}
        split = {s: self.pieces.findall(s) for s in stretches if s not in words}
        short = defaultdict(list)
        for piece in words.union(*split.values()).difference(self.known):
            raw = piece.encode("utf-8")
            if raw in self.ids or len(raw) > self.SHORT:
                self.known[piece] = np.array(self.encode_piece(raw), "<u4").tobytes()
            else:
                short[len(raw)].append(piece)
        for pieces in short.values():
            self._merge(pieces)
        for stretch, pieces in split.items():
            if len(pieces) > 1:
                self.known[stretch] = b"".join(map(self.known.__getitem__, pieces))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of every text, as little-endian unsigned 32-bit integers."""
        split = [_STRETCH.findall(text) for text in texts]
        wanted = set(chain.from_iterable(split))
        if len(self.known) > self.REMEMBERED:
            self.known = {stretch: self.known[stretch] for stretch in wanted.intersection(self.known)}
        size = len(self.known)
        self._learn(wanted.difference(self.known))
        ids = [b"".join(map(self.known.__getitem__, stretches)) for stretches in split]
        for stretch in [s for s in islice(reversed(self.known), len(self.known) - size) if len(s) > self.KEPT_LENGTH]:
            del self.known[stretch]
        return ids


#: The encoder of this process, so that tasks which follow each other share it.
_encoder: tuple[int, Encoder] | None = None


def _encoder_of(shared) -> Encoder:
    global _encoder
    key = hash((len(shared.value), shared.value[-1]))
    if _encoder is None or _encoder[0] != key:
        _encoder = (key, Encoder(shared.value))
    return _encoder[1]


def encode(docs: DataFrame, tokens: list[bytes], key: str = "doc_id", text: str = "text", digest: str | None = None) -> DataFrame:
    """``key`` and ``ids`` of every row: its token ids, packed as little-endian 32-bit integers.

    The packed form is what training jobs map into memory.  With ``digest``, a column of that
    name holds the SHA-256 of the bytes that the ids decode to, to compare with the text.
    No special tokens are made: their strings are ordinary text.  A null or empty text has no
    tokens; repeated rows give repeated results; other columns are ignored.  The vocabulary is
    sent to every executor; its size does not depend on the data.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder_of(shared)
        for batch in slices(batches, 200):
            ids = encoder.encode([value or "" for value in batch.column("text").to_pylist()])
            columns = {key: batch.column("key"), "ids": pa.array(ids, pa.binary())}
            if digest:
                columns[digest] = pa.array([sha256(decoded(packed, encoder.tokens)).hexdigest() for packed in ids], pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    pruned = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    added = [StructField("ids", BinaryType())] + ([StructField(digest, StringType())] if digest else [])
    return pruned.mapInArrow(apply, StructType([docs.schema[key], *added]))


def decoded(packed: bytes, tokens: list[bytes]) -> bytes:
    """The bytes that packed token ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def decode(encoded: DataFrame, tokens: list[bytes], ids: str = "ids", into: str = "bytes") -> DataFrame:
    """``encoded`` with a column of the bytes that its packed token ids stand for.

    Null ids decode to null.  An existing column named ``into`` is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)
    kept = encoded.drop(into)
    names = [*kept.columns, into]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [None if packed is None else decoded(packed, shared.value) for packed in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names)

    return kept.mapInArrow(apply, StructType([*kept.schema, StructField(into, BinaryType())]))


def token_digests(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Encodes every document and decodes the ids again: counts and digests of both."""
    return encode(docs, tokens, digest="decoded_sha256").select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "decoded_sha256"
    )


def default_ranks() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, source_dir: str, ranks: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    return token_digests(read_table(spark, source_dir, "documents"), read_ranks(ranks or default_ranks()))
