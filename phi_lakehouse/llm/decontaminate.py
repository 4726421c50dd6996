"""Benchmark decontamination: passages of benchmark items in training documents.

Texts are compared by winnowing.  Of every window of ten words only the smallest hash of its
word groups is kept as a fingerprint.  A window that a document shares with an item has the
same smallest group in both, so a join of the few fingerprints meets every shared window.
Each hit is then extended to the whole window, word by word, and dropped if it does not hold.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phi_lakehouse.llm.batches import broadcast_if_small, read_table, saved

WINDOW = 10
#: Word groups of a window: three of them, each two words shorter than the window.
_GROUPS = 3
#: Distinct benchmark windows (some 150 bytes each) up to which they are sent to all tasks.
_BROADCAST_WINDOWS = 200_000
#: Everything but digits, a-z and characters beyond ASCII parts words.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The hashed words of a text, A-Z in lower case; none for null."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = F.filter(F.split(F.coalesce(lower, F.lit("")), _BETWEEN), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _let(value: Column, body) -> Column:
    """``body(value)``, where ``value`` is computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _upto(n: Column) -> Column:
    """The numbers 0 to n - 1."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _group_size(window: int) -> int:
    return max(1, window - _GROUPS + 1)


def fingerprints(words: Column, window: int) -> Column:
    """The smallest word group of every window: (hash, place), the leftmost of equal ones."""
    group = _group_size(window)
    groups = F.transform(
        _upto(F.size(words) - group + 1),
        lambda i: F.struct(F.xxhash64(F.slice(words, i + 1, group)).alias("hash"), i.alias("place")),
    )
    smallest = _let(
        groups,
        lambda g: F.transform(
            _upto(F.size(words) - window + 1), lambda i: F.array_min(F.slice(g, i + 1, window - group + 1))
        ),
    )
    # Neighbouring windows mostly share their smallest group; it counts once.
    return _let(smallest, lambda s: F.filter(s, lambda x, i: (i == 0) | (x["place"] != s[F.greatest(i - 1, F.lit(0))]["place"])))


def _smallest_hashes(words: Column, window: int) -> Column:
    """The distinct hashes of the fingerprints, without their places."""
    group = _group_size(window)
    hashes = F.transform(_upto(F.size(words) - group + 1), lambda i: F.xxhash64(F.slice(words, i + 1, group)))
    return _let(
        hashes,
        lambda g: F.array_distinct(
            F.transform(_upto(F.size(g) - (window - group)), lambda i: F.array_min(F.slice(g, i + 1, window - group + 1)))
        ),
    )


def benchmark_windows(items: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Every distinct window of the items: its length, words, fingerprint and item ids.

    An item of fewer than ten words is one window of its own length.
    """
    words = items.select(items[item].alias("item"), words_of(items[text]).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW))
    windows = words.select(
        "item", length.alias("length"),
        F.explode(F.transform(_upto(F.size("words") - length + 1), lambda i: F.slice("words", i + 1, length))).alias("window"),
    )
    distinct = saved(windows.groupBy("length", "window").agg(F.collect_set("item").alias("items")))
    first = F.lit(None).cast("struct<hash: bigint, place: int>")
    for n in lengths_of(distinct):
        first = F.when(F.col("length") == n, fingerprints(F.col("window"), n)[0]).otherwise(first)
    return distinct.withColumn("first", first).select(
        "length", "window", "items", F.col("first.hash").alias("hash"), F.col("first.place").alias("offset")
    )


def lengths_of(windows: DataFrame) -> list[int]:
    """The window lengths in use: ten, and any smaller one that a short item has."""
    return sorted(r[0] for r in windows.select("length").distinct().collect())


def find_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that hold a window of an item: the hit words and the items.

    Returns ``key``, ``digest`` (of the text), ``spans`` (start and end of hit windows, in
    words) and ``items``.  Rows with one key and one text are one document here.  Null texts
    have no words; items without an id mark words but are not listed; an empty table on
    either side gives no rows.
    """
    windows = saved(benchmark_windows(items))
    lengths = lengths_of(windows) or [WINDOW]
    small = broadcast_if_small(windows, _BROADCAST_WINDOWS)
    texts = docs.select(docs[key].alias("key"), F.xxhash64(docs[text]).alias("digest"), docs[text].alias("text"))
    told = texts.select("key", "digest", words_of(F.col("text")).alias("words"))
    hashes = F.concat(*[
        F.transform(_smallest_hashes(F.col("words"), n), lambda h: F.struct(F.lit(n).alias("length"), h.alias("hash")))
        for n in lengths
    ])
    # Most documents share no fingerprint at all; only the others are looked at word by word.
    suspects = saved(
        told.select("key", "digest", F.explode(hashes).alias("mark")).select("key", "digest", "mark.*")
        .join(small.select("length", "hash"), ["length", "hash"], "left_semi")
        .select(F.col("key").alias("_key"), F.col("digest").alias("_digest")).distinct()
    )
    same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("digest") == F.col("_digest"))
    pruned = texts.join(broadcast_if_small(suspects, _BROADCAST_WINDOWS), same, "left_semi").select(
        "key", "digest", words_of(F.col("text")).alias("words")
    )

    def marks(words: Column, n: int) -> Column:
        # Around each fingerprint go the words of all windows that it can stand for.
        reach = n - _group_size(n)
        return F.transform(
            fingerprints(words, n),
            lambda f: F.struct(
                F.lit(n).alias("length"), f["hash"].alias("hash"), f["place"].alias("place"),
                F.least(f["place"], F.lit(reach)).alias("before"),
                F.slice(words, F.greatest(f["place"] - reach, F.lit(0)) + 1, n + reach).alias("around"),
            ),
        )

    marked = F.concat(*[marks(F.col("words"), n) for n in lengths])
    found = (
        pruned.select("key", "digest", F.explode(marked).alias("mark"))
        .select("key", "digest", "mark.*")
        .join(small, ["length", "hash"])
        .where(F.col("before") >= F.col("offset"))
        .where(F.slice("around", F.col("before") - F.col("offset") + 1, F.col("length")) == F.col("window"))
        .withColumn("start", F.col("place") - F.col("offset"))
    )
    return found.groupBy("key", "digest").agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    ).withColumnRenamed("key", key)


def covered(spans: Column) -> Column:
    """How many words lie in at least one of the sorted spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(
        spans,
        start,
        lambda seen, s: F.struct(
            F.greatest(seen["end"], s["end"]).alias("end"),
            (seen["words"] + F.greatest(s["end"] - F.greatest(seen["end"], s["start"]), F.lit(0))).alias("words"),
        ),
        lambda seen: seen["words"],
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no window of an item, with all their columns.

    A null or empty text holds none; repeated rows stay or go together.
    """
    found = find_passages(docs, items, key, text).select(F.col(key).alias("found_key"), F.col("digest").alias("found_digest"))
    # Rows travel as one column, so the names of their columns can't clash.
    rows = docs.select(docs[key].alias("key"), F.xxhash64(docs[text]).alias("digest"), F.struct("*").alias("row"))
    same = F.col("key").eqNullSafe(F.col("found_key")) & (F.col("digest") == F.col("found_digest"))
    return rows.join(found, same, "left_anti").select("row.*")


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document: its words, those in benchmark windows, and a digest of the items."""
    docs = read_table(spark, source_dir, "documents")
    found = find_passages(docs, read_table(spark, source_dir, "benchmark")).withColumnRenamed("doc_id", "_key")
    counted = docs.select("doc_id", F.xxhash64("text").alias("_digest"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    same = counted["doc_id"].eqNullSafe(found["_key"]) & (counted["_digest"] == found["digest"])
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce(covered(F.col("spans")), F.lit(0).cast("long"))
    return counted.join(found.withColumn("items", F.col("items").cast("array<string>")), same, "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
