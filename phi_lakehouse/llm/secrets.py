"""Secret scan: credentials in texts, found by pattern and by entropy.

Patterns name what a credential looks like: an assignment to a secret-sounding name, an
access key id, a long run of hex digits.  Anything else that looks random is found by the
Shannon entropy of a window that slides over candidate strings.  The window's entropy is
kept up to date from the counts of its characters, one character in and one out per step,
and each character class has its own threshold, since sixteen hex digits cannot carry as
much entropy as sixty-four letters.  Strings that are random by design and no secret, such
as UUIDs or content digests that are labelled as such, are on an allow list.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from phi_lakehouse.llm.batches import read_table, with_results

#: Kinds of spans, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: Strings that may be secrets: long runs of the characters of encoded keys.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

#: Character classes with the least entropy, in bits a character, that counts as random: about one
#: in a hundred windows of random characters has less.
WINDOW = 20
CLASSES = (
    (re.compile(r"[0-9]+"), math.inf),  # numbers are ids or amounts
    (re.compile(r"[0-9a-fA-F]+"), 2.9),
    (re.compile(r"[0-9a-z_-]+|[0-9A-Z_-]+"), 3.38),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.64),
)

#: Random strings that are no secrets: UUIDs and labelled content digests.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(r"(?:sha|SHA)(?:1|256|384|512)[-_=].*"),
)
#: What stands before the content of a data link.
_DATA_LINK = ";base64,"

#: Where letters, capitals and digits change within a string, other than after a first capital.
_CHANGE = re.compile(r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])")


def _step(count: int) -> float:
    return count * math.log2(count) if count else 0.0


def random_windows(text: str, window: int, least: float) -> list[tuple[int, int]]:
    """Maximal spans of ``text`` whose every window has at least ``least`` bits a character."""
    if len(text) < window or least > math.log2(window):
        return []
    counts: dict[str, int] = {}
    total = 0.0  # the sum of c * log2(c) over the window's character counts
    spans: list[tuple[int, int]] = []
    for end, char in enumerate(text, 1):
        count = counts.get(char, 0)
        total += _step(count + 1) - _step(count)
        counts[char] = count + 1
        if end > window:
            gone = text[end - window - 1]
            count = counts[gone]
            total += _step(count - 1) - _step(count)
            counts[gone] = count - 1
        if end >= window and math.log2(window) - total / window >= least - 1e-9:
            start = end - window
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((start, end))
    return spans


def is_path(word: str) -> bool:
    """Whether a string is a path or a page link, of which no part between slashes looks random."""
    if not word.startswith("/") and "//" not in word:
        return False
    for part in word.split("/"):
        changes = len(_CHANGE.findall(part))
        if changes >= 3 and 4 * changes >= len(part) and not any(rule.fullmatch(part) for rule in ALLOWED):
            return False
    return True


def entropy_spans(text: str) -> list[tuple[int, int]]:
    """Spans of random-looking strings that mix letters and digits and are not allowed."""
    found = []
    for match in _CANDIDATE.finditer(text):
        word = match[0]
        if word.isalpha() or not any(c.isdigit() for c in word) or not any(c.isalpha() for c in word):
            continue
        if any(rule.fullmatch(word) for rule in ALLOWED) or is_path(word) or text.endswith(_DATA_LINK, 0, match.start()):
            continue
        least = next(bits for kind, bits in CLASSES if kind.fullmatch(word))
        found += [(match.start() + a, match.start() + b) for a, b in random_windows(word, WINDOW, least)]
    return found


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Every span (kind, start, end) of a text, in code points, ordered by start and kind."""
    spans = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    covered: list[list[int]] = []  # apart from each other, in order
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if covered and start < covered[-1][1]:
            covered[-1][1] = max(end, covered[-1][1])
        else:
            covered.append([start, end])
    for start, end in entropy_spans(text):
        after = bisect_right(covered, start, key=lambda s: s[1])
        if after == len(covered) or covered[after][0] >= end:
            spans.append(("entropy", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


_SPAN = StructType([
    StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType()),
])
_ARROW_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The secrets of every row: ``key`` and ``secrets``, an array of (kind, start, end).

    Offsets count code points and ``end`` is exclusive.  Entropy spans that overlap a span
    found by pattern are left out.  A null or empty text has no secrets; repeated rows give
    repeated results; other columns are ignored.
    """

    def scan(texts: list[str]) -> list[pa.Array]:
        found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t)] for t in texts]
        return [pa.array(found, pa.list_(_ARROW_SPAN))]

    return with_results(docs, key, text, StructType([StructField("secrets", ArrayType(_SPAN))]), scan)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the pattern spans, all spans.

    ``spans`` lists ``kind:start:end``, comma-joined; ``base_sha256`` is the SHA-256 of the
    same list without the entropy spans.
    """
    found = scan_secrets(read_table(spark, source_dir, "documents"))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count("entropy").alias("n_entropy"),
    )
