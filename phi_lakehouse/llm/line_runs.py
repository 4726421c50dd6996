"""Line deduplication: later copies of runs of lines that a corpus repeats.

Every text is a sequence of line ids, and the corpus is the set of all their suffixes.  The
suffixes are sorted by prefix doubling: once they are ranked by their first ``h`` lines, the
ranks at a line and ``h`` lines on rank them by ``2 * h`` lines.  Suffixes that no other one
equals so far can't begin a repeated run and drop out, so each step handles fewer rows.
Suffixes with a common prefix lie next to each other; such an interval holds all copies of a
run, of which the first in document order stays.

A run counts from fifty words on.  A line is deleted exactly if it lies in a run of whole
lines, of at least that many words together, that the corpus holds at an earlier place too.
Each such run is covered by its shortest parts of fifty words, so only those are looked up.

Words are parted by any white space.  Lines without words are layout: they are not compared, and
those that follow a deleted line go with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phi_lakehouse.llm.batches import read_table, saved

MIN_WORDS = 50
#: A word: characters other than ASCII white space.
_WORD = r"[^\x20\x09-\x0D]+"
#: How many of the most common lines are told to every task.
_COMMON = 1000


def _doc(key: Column, text: Column) -> Column:
    """What tells documents apart and orders them: the key, missing ones last, and the text."""
    return F.struct(key.isNull().alias("missing"), key.alias("key"), F.xxhash64(text).alias("digest"))


def _n_words(line: Column) -> Column:
    """The number of words of a line that has any."""
    # Most lines have single spaces between words only, and counting those is much faster.
    odd = line.startswith(" ") | line.endswith(" ") | line.contains("  ")
    for space in "\t\v\f\r":
        odd = odd | line.contains(space)
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    return F.when(odd, F.regexp_count(line, F.lit(_WORD))).otherwise(spaces + 1)


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Every line that has words: its document, place among such lines, id and number of words."""
    worded = F.filter(F.split(docs[text], "\n", -1), lambda line: line.rlike(_WORD))
    return docs.select(_doc(docs[key], docs[text]).alias("doc"), F.posexplode(worded).alias("at", "line")).select(
        "doc", "at", F.xxhash64("line").alias("id"), _n_words(F.col("line")).alias("words")
    )


def _with_shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """Lines with the length of the shortest long-enough run that starts (``ahead``) and that
    ends (``back``) there; null where the document has none."""
    doc = Window.partitionBy("doc")
    upto = F.sum("words").over(doc.orderBy("at"))
    told = lines.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("words"))
    after = F.count("*").over(doc.orderBy("before").rangeBetween(1, min_words - 1))
    earlier = F.count("*").over(doc.orderBy("upto").rangeBetween(1 - min_words, -1))
    return told.select(
        "doc", "at", "id",
        F.when(F.sum("words").over(doc) - F.col("before") >= min_words, after + 1).cast("int").alias("ahead"),
        F.when(F.col("upto") >= min_words, earlier + 1).cast("int").alias("back"),
    )


def _looked_up(rows: DataFrame, table: DataFrame, on: list[str], value: str) -> DataFrame:
    """``rows`` (of lines: ``doc`` and one place) that ``table`` knows, with its ``value``.

    ``table`` has one row for each ``on``, and its ``count``.  The most common ones are broadcast,
    so their rows need not meet in one task and are spread evenly.  Every other one has less than
    one in ``_COMMON`` of all rows.
    """
    common = table.orderBy(F.desc("count"), *on).limit(_COMMON).select(*on, F.col(value).alias("common"))
    marked = rows.join(F.broadcast(common), on, "left")
    place = "at" if "at" in rows.columns else "start"
    spread = F.when(F.col("common").isNotNull(), F.xxhash64("doc", place))
    others = table.select(*on, F.lit(0).cast("long").alias("spread"), F.col(value).alias("other"))
    found = marked.withColumn("spread", F.coalesce(spread, F.lit(0))).join(others, [*on, "spread"], "left")
    return found.withColumn(value, F.coalesce("common", "other")).where(F.col(value).isNotNull()).drop("common", "other", "spread")


def _doubled(ranked: DataFrame, h: int) -> DataFrame:
    """Ranks by ``2 * h`` lines from ranks by ``h`` lines, for suffixes that have an equal."""
    there = Window.partitionBy("doc").orderBy("at").rangeBetween(h, h)
    pairs = ranked.select("doc", "at", "rank", F.first("rank").over(there).alias("next")).where("next is not null")
    ordered = pairs.groupBy("rank", "next").count().where("count > 1").orderBy("rank", "next")
    # Numbered once, since two plans could number them differently.
    names = saved(ordered.select("rank", "next", "count", F.monotonically_increasing_id().alias("name")))
    return saved(_looked_up(pairs, names, ["rank", "next"], "name").select("doc", "at", F.col("name").alias("rank")))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Later copies of repeated runs: ``doc`` and its merged ``spans`` of lines (start, end).

    Only lines that have words are numbered.
    Rows with one key and one text are one document.  Null texts have no lines.
    """
    lines = _lines(docs, key, text).repartition("doc").dropDuplicates(["doc", "at"])
    repeated = _lines(docs, key, text).groupBy("id").count().where("count > 1")
    known = repeated.withColumn("known", F.lit(True))
    active = saved(_looked_up(_with_shortest_runs(lines, min_words), known, ["id"], "known").drop("known"))
    runs = saved(
        active.select("doc", F.col("at").alias("start"), F.col("ahead").alias("lines"))
        .union(active.select("doc", F.col("at") - F.col("back") + 1, "back"))
        .where("lines is not null")
        .distinct()
    )
    ranked = active.select("doc", "at", F.col("id").alias("rank"))
    longest = runs.agg(F.max("lines")).first()[0] or 0
    copies, h = None, 1
    while h <= longest:
        # The ranks of a run's first and last h lines, which overlap, tell all of the run.
        first = ranked.select("doc", F.col("at").alias("start"), F.col("rank").alias("first"))
        last = ranked.select("doc", F.col("at").alias("tail"), F.col("rank").alias("last"))
        told = (
            runs.where((F.col("lines") >= h) & (F.col("lines") < 2 * h))
            .join(first, ["doc", "start"])
            .withColumn("tail", F.col("start") + F.col("lines") - h)
            .join(last, ["doc", "tail"])
        )
        same = ["lines", "first", "last"]
        place = F.struct("doc", "start")
        origin = told.groupBy(*same).agg(F.min(place).alias("origin"), F.count("*").alias("count")).where("count > 1")
        later = _looked_up(told, origin, same, "origin").where(place > F.col("origin"))
        # Saved, so that no plan holds the joins of all steps: planning that takes much memory.
        found = saved(later.select("doc", "start", (F.col("start") + F.col("lines")).alias("end")))
        copies = found if copies is None else copies.union(found)
        h *= 2
        if h <= longest:
            ranked = _doubled(ranked, h // 2)
    if copies is None:
        copies = runs.select("doc", "start", F.col("lines").alias("end")).limit(0)
    spans = F.array_sort(F.collect_set(F.struct("start", "end")))
    return copies.groupBy("doc").agg(_merged(spans).alias("spans"))


def _merged(spans: Column) -> Column:
    """Sorted spans, with those that overlap or touch made one."""
    none = F.slice(spans, 1, 0)
    return F.aggregate(
        spans,
        none,
        lambda out, s: F.when(
            (F.size(out) > 0) & (F.element_at(out, F.greatest(F.size(out), F.lit(1)))["end"] >= s["start"]),
            F.concat(
                F.slice(out, 1, F.greatest(F.size(out) - 1, F.lit(0))),
                F.array(F.struct(
                    F.try_element_at(out, F.lit(-1))["start"].alias("start"),
                    F.greatest(F.try_element_at(out, F.lit(-1))["end"], s["end"]).alias("end"),
                )),
            ),
        ).otherwise(F.concat(out, F.array(s))),
    )


def delete_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with later copies of repeated runs cut from ``text``, and ``_deleted_lines``.

    All other columns stay; one that is named ``_deleted_lines`` already is replaced.  A document
    that is a later copy as a whole is left with an empty text; a null text stays null.  Repeated
    rows come out alike.
    """
    docs = docs.drop("_deleted_lines")
    runs = repeated_runs(docs, min_words, key, text)
    # Rows travel as one column, so the names of their columns can't clash.
    rows = docs.select(_doc(docs[key], docs[text]).alias("of"), F.struct("*").alias("row"))
    joined = rows.join(runs, F.col("of") == F.col("doc"), "left")
    whole_text = F.col("row")[text]
    lines = F.split(whole_text, "\n", -1)
    places = F.filter(F.transform(lines, lambda line, i: F.when(line.rlike(_WORD), i)), lambda i: i.isNotNull())
    # From a span's first line, or the start of the text, to the next line with words that stays.
    whole = F.transform("spans", lambda s: F.struct(
        F.when(s["start"] == 0, 0).otherwise(F.get("places", s["start"])).alias("start"),
        F.coalesce(F.get("places", s["end"]), F.size(lines)).alias("end"),
    ))
    joined = joined.withColumn("places", F.when(F.col("spans").isNotNull(), places)).withColumn("spans", whole)
    left = F.filter(lines, lambda line, i: ~F.exists("spans", lambda s: (i >= s["start"]) & (i < s["end"])))
    deleted = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    cut = F.when(F.col("spans").isNull(), whole_text).otherwise(F.array_join(left, "\n"))
    return joined.select(
        *[cut.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns],
        F.coalesce(deleted, F.lit(0)).cast("long").alias("_deleted_lines"),
    )


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without later copies of repeated runs, and what was deleted."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    lines = F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0)).cast("long")
    cut = delete_repeated_lines(docs.withColumn("n_lines", F.when(F.col("text").isNull(), F.lit(0).cast("long")).otherwise(lines)))
    return cut.select("doc_id", "n_lines", F.col("_deleted_lines").alias("n_deleted"), "text")
