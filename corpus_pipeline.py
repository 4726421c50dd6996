"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that the one before it kept, with all their columns, and
returns what it keeps; the last one returns token ids.  ``run`` writes every stage's result
as Parquet and reads it back, so a later stage never repeats the work of an earlier one, also
when executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phi_lakehouse.llm import decontaminate, line_runs, near_duplicates, quality, tokenize
from phi_lakehouse.llm.batches import read_table
from phi_lakehouse.session import checkpoint_root, new_run_id


def reject_poor_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that read like prose of their language."""
    return quality.keep_good(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without later copies of runs of lines; those left with no text go."""
    cut = line_runs.delete_repeated_lines(docs).where("_deleted_lines = 0 or trim(text) <> ''").drop("_deleted_lines")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, with their number and a digest of what they decode to."""
    tokens = tokenize.read_ranks(tokenize.default_ranks())
    return tokenize.encode(docs, tokens, digest="text_sha256").select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "text_sha256"
    )


STAGES = [
    ("quality rules", reject_poor_texts),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` and returns the token ids."""
    folder = f"{checkpoint_root(spark)}/corpus/{new_run_id()}"
    docs = read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
