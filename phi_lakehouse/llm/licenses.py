"""Licence scan: short licence notices in texts, also those with typing errors.

A notice of which up to ``n`` letters may be wrong is cut into ``n + 1`` pieces: wherever it
stands, at least one of its pieces stands unchanged.  One pass over the text finds the pieces of
all notices at once, and only around them does a search with bounded errors check the rest.

Texts are compared as lower-case words with one space between them, so line breaks, comment
marks and punctuation within a notice don't matter.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from phi_lakehouse.llm.batches import read_table, with_results


@dataclass(frozen=True)
class Notice:
    """A phrase that tells a licence.  ``errors`` letters may be missing, added or changed."""

    label: str
    phrase: str  # lower-case words with one space between them
    errors: int = 0


#: The names of licences, which must stand as they are.
NAMES = (
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
)
#: Sentences by which common licences are known; about one letter in twelve may be wrong.
NOTICES = NAMES + (
    Notice("apache", "licensed under the apache license", 2),
    Notice("apache", "you may not use this file except in compliance with the license", 5),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 6),
    Notice("cc", "licensed under a creative commons", 2),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("gpl", "licensed under the gnu general public license", 3),
    Notice("gpl", "under the terms of the gnu general public license", 4),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", 6),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("mit", "released under the mit license", 2),
    Notice("mpl", "subject to the terms of the mozilla public license", 4),
)

#: Lower-cases A-Z and puts a space in place of every other character that is no letter or digit.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


class Scanner:
    """Finds a fixed list of notices in texts."""

    def __init__(self, notices: Sequence[Notice] = NOTICES):
        self.notices = notices
        seeds: dict[str, list[tuple[int, int]]] = {}
        for number, notice in enumerate(notices):
            whole = f" {notice.phrase} "
            cuts = [len(whole) * i // (notice.errors + 1) for i in range(notice.errors + 2)]
            for start, end in zip(cuts, cuts[1:]):
                seeds.setdefault(whole[start:end], []).append((number, start))
        self.seeds = ahocorasick.Automaton()
        for seed, places in seeds.items():
            self.seeds.add_word(seed, (len(seed), places))
        self.seeds.make_automaton()
        # The best match is the one with the fewest errors, which starts and ends with words.
        self.patterns = [
            regex.compile(rf"(?b)(?<= )(?:{regex.escape(n.phrase, literal_spaces=True)}){{e<={n.errors}}}(?= )") if n.errors else None
            for n in notices
        ]

    def _matches(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Notice, start, end and errors of every match in words with single spaces around them."""
        searched = [0] * len(self.notices)
        for last, (size, places) in self.seeds.iter(text):
            for number, offset in places:
                notice, start = self.notices[number], last + 1 - size - offset
                if not notice.errors:
                    yield number, start + 1, start + 1 + len(notice.phrase), 0
                    continue
                # Where the notice can lie if this piece of it is unchanged, and was not found yet.
                low = max(start - notice.errors, searched[number], 0)
                high = start + len(notice.phrase) + 2 + notice.errors
                found = self.patterns[number].search(text, low, high) if low + len(notice.phrase) - notice.errors < high else None
                if found:
                    searched[number] = found.end()
                    yield number, found.start(), found.end(), sum(found.fuzzy_counts)

    def scan(self, text: str) -> tuple[int, list[dict]]:
        """The number of words, and every notice found: its label, phrase, place in the text
        (code points, end exclusive), first word (from 0) and errors."""
        plain = text.encode("utf-8").translate(_PLAIN)
        words = plain.split()
        found = sorted(self._matches(f" {b' '.join(words).decode('utf-8')} "), key=lambda m: (m[1], m[2], m[0]))
        if not found:
            return len(words), []
        # Where every word stands, in the searched text and in the text itself.
        starts, spans, at = [], [], 1
        for word in re.finditer("[^ ]+", plain.decode("utf-8")):
            starts.append(at)
            spans.append(word.span())
            at += word.end() - word.start() + 1
        out = []
        for number, start, end, errors in found:
            notice, first, last = self.notices[number], bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
            out.append({
                "label": notice.label, "phrase": notice.phrase, "start": spans[first][0], "end": spans[last][1],
                "word": first, "errors": errors,
            })
        return len(words), out


@lru_cache(maxsize=4)
def _scanner(notices: tuple[Notice, ...]) -> Scanner:
    """One scanner for all batches of a process."""
    return Scanner(notices)


_NOTICE = StructType([
    StructField("label", StringType()), StructField("phrase", StringType()), StructField("start", LongType()),
    StructField("end", LongType()), StructField("word", LongType()), StructField("errors", LongType()),
])
_ARROW_NOTICE = pa.struct([
    (f.name, pa.string() if isinstance(f.dataType, StringType) else pa.int64()) for f in _NOTICE
])


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The notices of every row: ``key``, ``n_words`` and ``notices``, in their order in the text.

    A null or empty text has none; repeated rows give repeated results; other columns are
    ignored.
    """
    listed = tuple(notices)

    def scan(texts: list[str]) -> list[pa.Array]:
        found = [_scanner(listed).scan(value) for value in texts]
        return [pa.array([n for n, _ in found], pa.int64()), pa.array([spans for _, spans in found], pa.list_(_ARROW_NOTICE))]

    return with_results(docs, key, text, StructType([StructField("n_words", LongType()), StructField("notices", ArrayType(_NOTICE))]), scan)


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence names and notices of every document.

    ``n_base`` counts the places of licence names, ``first_word`` and ``last_word`` are the outer
    ones; ``labels`` adds what notices tell.  ``score`` is the share of letters that agree in the
    best match, or 0 without one.
    """
    found = scan_licenses(read_table(spark, source_dir, "documents"))
    names = [n.phrase for n in NAMES]
    base = F.filter("notices", lambda n: n["phrase"].isin(names))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda n: n["label"]))), ",")
    agree = F.transform("notices", lambda n: 1 - n["errors"] / F.length(n["phrase"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda n: n["word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda n: n["word"])).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(agree), F.lit(0.0)).alias("score"),
        F.transform("notices", lambda n: F.struct(n["label"].alias("label"), n["start"].alias("start"), n["end"].alias("end"), n["errors"].alias("errors"))).alias("evidence"),
    )
