"""Structured Streaming jobs.

Inputs are file streams: each new file (a raw extract drop, a batch of log objects) is one
unit of progress recorded in the query's checkpoint, so a restart neither skips nor rereads
a file.  Outputs use one of three exactly-once patterns:

* **append-only outputs** (silver and quarantine lines, flattened events) use the Parquet file
  sink, whose commit log makes every micro-batch land exactly once;
* **running counts** (events per day and principal, trail status per day) are streaming
  aggregations whose state lives in the checkpoint; each micro-batch publishes the complete
  result as a new version folder and repoints a catalog table to it;
* **re-sequencing with late lines** (encounter gaps, the readmission summary) keeps the
  encounters seen so far in a bronze folder partitioned by patient bucket and batch id.  A
  batch appends its lines, re-sequences only the patients it touched, and appends a new version
  of just these patients; readers take the newest version of each patient (and the newest
  attempt of each bronze batch), so a replay supersedes a failed attempt and nothing is ever
  overwritten or deleted.  Every so many batches the touched buckets are written whole, so a
  reader never has to look through more than the versions since.  A late line lands in its
  patient's order and revises the row after it.

Queries default to ``trigger(availableNow=True)``: process everything that has arrived, then
stop.  Pass ``trigger={"processingTime": "1 minute"}`` to run continuously.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from phi_lakehouse.functions.tokens import keyed_token
from phi_lakehouse.operators import audit as A
from phi_lakehouse.operators import readmission as R
from phi_lakehouse.operators.deid import SILVER_COLUMNS, DeidPolicy, deidentify
from phi_lakehouse.operators.erasure import SUBJECT, requested_subjects
from phi_lakehouse.operators.ingest import drop_overflow, split_malformed, stamp_quarantine
from phi_lakehouse.plans.context import JobContext
from phi_lakehouse.plans.deidentify import silver_frame
from phi_lakehouse.session import checkpoint_root, dataset_tag
from phi_lakehouse.sources.raw import ENCOUNTER_RAW_SCHEMA, PATIENT_RAW_SCHEMA, is_folder, table_path
from phi_lakehouse.sources.sinks import ensure_registered, latest_published, publish_version
from phi_lakehouse.sources.trail import TRAIL_OBJECT_SCHEMA

AVAILABLE_NOW = {"availableNow": True}
_VERSION = "_version"
_COMMITS = "_commits"
#: Ends the name of a version that holds every patient of its buckets.
_WHOLE = "-whole"
#: One batch in so many writes the buckets it touches whole.
MERGE_EVERY = 16
ERASURE_KEY = "erasure_key"


# --------------------------------------------------------------------------- sources


def file_stream(spark: SparkSession, folder: str, schema: StructType, name_glob: str = "*", max_files: int = 1000) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` whose names match ``name_glob``.

    A micro-batch takes up to ``max_files`` of them; the rest follow in the next ones.
    """
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", name_glob)
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )


def table_stream(spark: SparkSession, source_dir: str, name: str, schema: StructType) -> DataFrame:
    """The input table ``name`` of a folder of Parquet tables, read as a stream of files.

    A table is a folder of files or a single file; a single one is picked from its folder by name.
    """
    path = table_path(source_dir, name)
    if is_folder(spark, path):
        return file_stream(spark, path, schema, "*.parquet")
    return file_stream(spark, source_dir, schema, f"{name}.parquet")


# --------------------------------------------------------------------------- plumbing


def stream_checkpoint(ctx: JobContext, name: str) -> str:
    """Checkpoint folder of one stream, unique to its input and to the lakehouse it writes.

    Progress recorded for one lakehouse must never be taken as progress of another, so the
    folder name includes a digest of the lakehouse root as well as the input's tag.
    """
    owner = hashlib.sha1(ctx.lakehouse.root.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(ctx.spark)}/phi_lakehouse/{dataset_tag(ctx.source_dir)}-{owner}/{name}"


def stream_output(ctx: JobContext, name: str, part: str) -> str:
    """Folder of one part (bronze, output, log, …) of a stream's state in the lakehouse."""
    return ctx.lakehouse.path("streams", f"{name}/{part}")


def _writer(df: DataFrame, checkpoint: str, trigger: dict):
    return df.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)


def await_all(queries: list[StreamingQuery]) -> None:
    """Waits for every query; with an available-now trigger they stop on their own."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def _publish_complete(table: str, base: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch body: writes the complete result as a new version, then repoints ``table``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        path = f"{base}/v/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        publish_version(batch.sparkSession, batch, table, path)

    return publish


# --------------------------------------------------------------------------- de-identification


def run_deidentify_stream(
    ctx: JobContext,
    lines: DataFrame,
    silver_out: str,
    quarantine_out: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Splits streamed raw lines: clean ones to silver, malformed ones to quarantine.

    Each output is a file sink with its own checkpoint; ``quarantine_ts`` is the processing
    time of the micro-batch that held the line.
    """
    clean, bad = split_malformed(lines)
    silver = deidentify(drop_overflow(clean), DeidPolicy(), ctx.require_key())
    quarantine = stamp_quarantine(bad, F.current_timestamp())
    q1 = _writer(silver, checkpoint + "/silver", trigger).format("parquet").start(silver_out)
    q2 = _writer(quarantine, checkpoint + "/quarantine", trigger).format("parquet").start(quarantine_out)
    return [q1, q2]


def deidentify_patients_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver patients built continuously from streamed raw patient lines."""
    ctx = JobContext.open(spark, source_dir)
    name = "deidentify_patients"
    silver_out = stream_output(ctx, name, "silver")
    await_all(
        run_deidentify_stream(
            ctx,
            table_stream(spark, source_dir, "patient_extract", PATIENT_RAW_SCHEMA),
            silver_out,
            stream_output(ctx, name, "quarantine"),
            stream_checkpoint(ctx, name),
        )
    )
    return spark.read.parquet(silver_out)


# --------------------------------------------------------------------------- erasure


def silver_with_erasure_key(ctx: JobContext) -> DataFrame:
    """Silver rows plus a keyed token of the lower-cased raw id, which requests are matched on.

    The raw id itself is never stored: the stream's table keeps only this second pseudonym.
    """
    clean, _ = split_malformed(ctx.read("patient_extract"))
    tagged = drop_overflow(clean).withColumn(ERASURE_KEY, keyed_token(F.lower(F.col("id")), ctx.require_key()))
    return deidentify(tagged, DeidPolicy(), ctx.require_key(), carry=(ERASURE_KEY,))


def run_erasure_stream(
    ctx: JobContext,
    requests: DataFrame,
    table: str,
    base: str,
    log_path: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Applies each micro-batch of requests to the silver table published as ``table``.

    A batch reads the current version, removes matching rows, writes a new version folder,
    checks the counts and repoints the table.  Its log row is appended with the batch id and
    an attempt stamp; ``erasure_stream_log`` keeps the latest attempt of each batch, so a
    replayed batch supersedes its earlier entry.
    """
    key = ctx.require_key()

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        subjects = requested_subjects(batch).select(keyed_token(F.col(SUBJECT), key).alias("_k")).distinct()
        # Counted against what earlier batches left, so a replayed batch logs what it removed.
        earlier = latest_published(spark, base + "/v", before=f"{batch_id:012d}")
        current = spark.read.parquet(earlier) if earlier else silver_with_erasure_key(ctx)
        hits = current.join(subjects, current[ERASURE_KEY] == subjects["_k"], "inner")
        removed, found = hits.agg(F.count(F.lit(1)), F.count_distinct("_k")).first()
        requested = subjects.count()
        before = current.count()
        kept = current.join(subjects, current[ERASURE_KEY] == subjects["_k"], "left_anti")

        def check(written: DataFrame) -> None:
            if before - removed != written.count():
                raise RuntimeError(f"erasure batch {batch_id}: {before} - {removed} != written rows")

        path = f"{base}/v/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        publish_version(spark, kept, table, path, check)
        log = spark.createDataFrame(
            [("patients", requested, found, removed, batch_id, attempt_version())],
            "table_name string, subjects_requested bigint, subjects_found bigint, rows_removed bigint, "
            "batch_id bigint, attempt string",
        ).withColumn("erased_at", F.current_timestamp())
        log.coalesce(1).write.mode("append").parquet(log_path)

    return _writer(requests, checkpoint, trigger).foreachBatch(apply).start()


def erasure_requests_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver patients kept free of every subject whose erasure request has arrived."""
    ctx = JobContext.open(spark, source_dir)
    name = "erasure_requests"
    ctx.lakehouse.ensure_database(spark)
    table = ctx.lakehouse.table("patients_erasure_stream")
    schema = spark.read.parquet(f"{source_dir.rstrip('/')}/erasure_requests.parquet").schema
    query = run_erasure_stream(
        ctx,
        table_stream(spark, source_dir, "erasure_requests", schema),
        table,
        stream_output(ctx, name, "silver"),
        stream_output(ctx, name, "erasure_log"),
        stream_checkpoint(ctx, name),
    )
    await_all([query])
    published = ensure_registered(spark, table, stream_output(ctx, name, "silver") + "/v")
    current = spark.table(table) if published else silver_with_erasure_key(ctx)
    return current.select(*SILVER_COLUMNS)


# --------------------------------------------------------------------------- encounters


def patient_bucket(patient: str, buckets: int) -> F.Column:
    """Bucket of a patient value: a hash modulo the bucket count (NULL patients share one)."""
    return F.pmod(F.xxhash64(F.col(patient)), F.lit(buckets)).cast("int")


def default_buckets(spark: SparkSession) -> int:
    """Patient buckets of the bronze and output folders: the session's shuffle parallelism.

    More buckets make a late line rewrite less history; fewer make each batch write fewer
    folders.  Tying it to ``spark.sql.shuffle.partitions`` sizes both with the cluster.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def kept_buckets(spark: SparkSession, bronze: str, buckets: int | None = None) -> int:
    """The number of patient buckets of a stream, fixed by its first run.

    It is stored beside the bronze copy, so a restart finds every patient in their bucket
    whatever the session's settings are by then.
    """
    path = f"{bronze}/_buckets"
    try:
        return int(spark.read.text(path).first()[0])
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    chosen = buckets or default_buckets(spark)
    spark.createDataFrame([(str(chosen),)], "value string").coalesce(1).write.text(path)
    return chosen


def attempt_version() -> str:
    """A stamp that sorts later for every later attempt: nanosecond time plus a random part."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _append_version(df: DataFrame, path: str, *partition_cols: str, version: str) -> None:
    """Appends ``df`` as version ``version`` of its partitions, then records the version as
    committed; nothing is overwritten.

    The rebalance hint clusters rows by partition, so a folder gets few files per batch, and
    lets adaptive execution split a partition that holds a hot patient's bucket.  The commit
    record is written only after every file of the version is in place, so readers never
    take a version that a failed attempt left half-written.
    """
    (
        df.withColumn(_VERSION, F.lit(version))
        .hint("rebalance", *partition_cols)
        .write.mode("append")
        .partitionBy(*partition_cols, _VERSION)
        .parquet(path)
    )
    record = df.sparkSession.createDataFrame([(version,)], "value string").coalesce(1)
    record.write.mode("errorifexists").text(f"{path}/{_COMMITS}/{version}")


def committed_versions(spark: SparkSession, path: str) -> DataFrame:
    """The versions recorded as committed under ``path`` (one small row each)."""
    try:
        return spark.read.text(f"{path}/{_COMMITS}/*").select(F.col("value").alias(_VERSION))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], f"{_VERSION} string")
        raise


def latest_versions(df: DataFrame, *group_cols: str, committed_under: str | None = None) -> DataFrame:
    """Rows of the newest ``_version`` within each group: later attempts supersede earlier ones.

    With ``committed_under``, only versions recorded as committed there are considered.
    Groups should be few, like batches: the list of them goes to every task.  Dealt by group, all
    rows of a large batch would meet in one task.
    """
    if committed_under is not None:
        df = df.join(F.broadcast(committed_versions(df.sparkSession, committed_under)), _VERSION, "left_semi")
    newest = df.groupBy(*group_cols).agg(F.max(_VERSION).alias(_VERSION))
    return df.join(F.broadcast(newest), [*group_cols, _VERSION], "left_semi").drop(_VERSION)


def latest_patients(df: DataFrame, committed_under: str) -> DataFrame:
    """Every patient's rows from the newest committed version that has the patient.

    Versions older than a bucket's newest whole one are not looked at.  Only patients that
    several of the others hold are matched again, so rows are not shuffled while there are none.
    """
    df = df.join(F.broadcast(committed_versions(df.sparkSession, committed_under)), _VERSION, "left_semi")
    whole = df.where(F.col(_VERSION).endswith(_WHOLE)).groupBy("_bucket").agg(F.max(_VERSION).alias("_since"))
    recent = df.join(F.broadcast(whole), "_bucket", "left").where(f"_since is null or {_VERSION} >= _since").drop("_since")
    several = (
        recent.groupBy(F.col("patient").alias("_patient"))
        .agg(F.min(_VERSION).alias("_oldest"), F.max(_VERSION).alias("_newest"))
        .where("_oldest < _newest")
    )
    superseded = F.col("patient").eqNullSafe(F.col("_patient")) & (F.col(_VERSION) < F.col("_newest"))
    return recent.join(several, superseded, "left_anti").drop(_VERSION)


def erasure_stream_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The erasure stream's log, one row per batch (its latest attempt)."""
    log = spark.read.parquet(log_path).withColumnRenamed("attempt", _VERSION)
    return latest_versions(log, "batch_id")


def _land_encounters(batch: DataFrame, batch_id: int, bronze: str, buckets: int) -> tuple[DataFrame, list[int]]:
    """Appends a batch to bronze and returns the history of the buckets it touched.

    Each attempt of a batch is its own version; history keeps, per batch, only the newest
    attempt, so a replay after a failure supersedes whatever the failed attempt left.
    """
    spark = batch.sparkSession
    rows = batch.withColumn("_bucket", patient_bucket("PATIENT", buckets)).withColumn("_batch", F.lit(batch_id))
    _append_version(rows, bronze, "_bucket", "_batch", version=attempt_version())
    touched = [r[0] for r in rows.select("_bucket").distinct().collect()]
    landed = spark.read.parquet(bronze).where(F.col("_bucket").isin(touched))
    return latest_versions(landed, "_batch", committed_under=bronze), touched


def _append_patients(
    out: str, batch_id: int, touched_buckets: list[int], touched: DataFrame, recomputed: DataFrame, merge_every: int
) -> None:
    """Appends the recomputed rows of the touched patients as a new version.

    One batch in ``merge_every`` adds the other patients of the touched buckets, unchanged from
    earlier batches, which makes that version whole.
    """
    version = f"{batch_id:012d}-{attempt_version()}"
    if batch_id % merge_every == merge_every - 1:
        try:
            earlier = recomputed.sparkSession.read.parquet(out).where(
                F.col("_bucket").isin(touched_buckets) & (F.col(_VERSION) < F.lit(f"{batch_id:012d}"))
            )
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
        else:
            previous = latest_patients(earlier, out)
            others = previous.join(touched, previous["patient"].eqNullSafe(touched["_touched"]), "left_anti")
            recomputed = others.unionByName(recomputed)
        version += _WHOLE
    _append_version(recomputed, out, "_bucket", version=version)


def run_encounter_gaps_stream(
    encounters: DataFrame, bronze: str, gaps_out: str, checkpoint: str, buckets: int | None = None,
    trigger: dict = AVAILABLE_NOW, merge_every: int = MERGE_EVERY,
) -> StreamingQuery:
    """Keeps per-encounter gaps current.  Only patients with new lines are re-sequenced and
    written; ``latest_patients`` reads the result."""
    buckets = kept_buckets(encounters.sparkSession, bronze, buckets)

    def apply(batch: DataFrame, batch_id: int) -> None:
        history, touched_buckets = _land_encounters(batch, batch_id, bronze, buckets)
        if not touched_buckets:
            return
        touched = batch.select(F.col("PATIENT").alias("_touched")).distinct()
        mine = history.join(touched, history["PATIENT"].eqNullSafe(touched["_touched"]), "left_semi")
        recomputed = R.encounter_gaps(mine.drop("_batch")).withColumn("_bucket", patient_bucket("patient", buckets))
        _append_patients(gaps_out, batch_id, touched_buckets, touched, recomputed, merge_every)

    return _writer(encounters, checkpoint, trigger).foreachBatch(apply).start()


def encounter_gaps_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-encounter gaps and flags, revised as late encounter lines arrive."""
    ctx = JobContext.open(spark, source_dir, keyed=False)
    name = "encounter_gaps"
    out = stream_output(ctx, name, "gaps")
    await_all(
        [
            run_encounter_gaps_stream(
                table_stream(spark, source_dir, "encounter_extract", ENCOUNTER_RAW_SCHEMA),
                stream_output(ctx, name, "bronze"),
                out,
                stream_checkpoint(ctx, name),
            )
        ]
    )
    return latest_patients(spark.read.parquet(out), out).select(*R.GAP_COLUMNS)


PATIENT_COUNTS_SCHEMA = "patient string, encounters bigint, readmissions bigint, _bucket int"
R_SUMMARY_SCHEMA = (
    "gender string, race string, ethnicity string, state string, birth_year_bucket int, "
    "total_encounters bigint, readmissions_30d bigint, readmission_rate double"
)


def run_readmission_stream(
    ctx: JobContext, encounters: DataFrame, silver: DataFrame, bronze: str, counts_out: str, gold_table: str,
    gold_base: str, checkpoint: str, buckets: int | None = None, trigger: dict = AVAILABLE_NOW,
    merge_every: int = MERGE_EVERY,
) -> StreamingQuery:
    """Keeps the gold summary current: per-patient counts are recomputed and written for patients
    with new lines, then gold is rebuilt from all per-patient counts (one row per patient) and
    silver."""
    key = ctx.require_key()
    buckets = kept_buckets(ctx.spark, bronze, buckets)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        history, touched_buckets = _land_encounters(batch, batch_id, bronze, buckets)
        if not touched_buckets:
            return
        touched = batch.select(F.col("PATIENT").alias("_touched")).distinct()
        mine = history.join(touched, history["PATIENT"].eqNullSafe(touched["_touched"]), "left_semi")
        recomputed = R.patient_counts(R.encounter_gaps(mine.drop("_batch"))).withColumn(
            "_bucket", patient_bucket("patient", buckets)
        )
        _append_patients(counts_out, batch_id, touched_buckets, touched, recomputed, merge_every)
        per_patient = latest_patients(spark.read.parquet(counts_out), counts_out).select(
            keyed_token("patient", key).alias("patient_token"), "encounters", "readmissions"
        )
        gold = R.cohort_summary(per_patient, silver)
        publish_version(spark, gold, gold_table, f"{gold_base}/v/{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    return _writer(encounters, checkpoint, trigger).foreachBatch(apply).start()


def readmission_summary_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold readmission summary kept current while encounter lines stream in."""
    ctx = JobContext.open(spark, source_dir)
    name = "readmission_summary"
    ctx.lakehouse.ensure_database(spark)
    table = ctx.lakehouse.table("readmission_summary_stream")
    await_all(
        [
            run_readmission_stream(
                ctx,
                table_stream(spark, source_dir, "encounter_extract", ENCOUNTER_RAW_SCHEMA),
                silver_frame(ctx),
                stream_output(ctx, name, "bronze"),
                stream_output(ctx, name, "patient_counts"),
                table,
                stream_output(ctx, name, "gold"),
                stream_checkpoint(ctx, name),
            )
        ]
    )
    if not ensure_registered(spark, table, stream_output(ctx, name, "gold") + "/v"):
        return spark.createDataFrame([], R_SUMMARY_SCHEMA)
    return spark.table(table)


# --------------------------------------------------------------------------- access logs


def storage_events_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Storage events flattened from log objects as they arrive (file sink, exactly once)."""
    ctx = JobContext.open(spark, source_dir, keyed=False)
    name = "storage_events"
    out = stream_output(ctx, name, "events")
    objects = table_stream(spark, source_dir, "trail_files", TRAIL_OBJECT_SCHEMA)
    q = _writer(A.flatten_events(objects), stream_checkpoint(ctx, name), AVAILABLE_NOW).format("parquet").start(out)
    await_all([q])
    return spark.read.parquet(out)


def _complete_stream(ctx: JobContext, name: str, result: DataFrame, empty_schema: str) -> DataFrame:
    """Runs a streaming aggregation in complete mode, publishing each batch's full result."""
    spark = ctx.spark
    ctx.lakehouse.ensure_database(spark)
    table = ctx.lakehouse.table(name + "_stream")
    q = (
        _writer(result, stream_checkpoint(ctx, name), AVAILABLE_NOW)
        .outputMode("complete")
        .foreachBatch(_publish_complete(table, stream_output(ctx, name, "result")))
        .start()
    )
    await_all([q])
    if not ensure_registered(spark, table, stream_output(ctx, name, "result") + "/v"):
        return spark.createDataFrame([], empty_schema)
    return spark.table(table)


def access_by_principal_day_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily storage-event counts by principal and action, updated as log objects arrive."""
    ctx = JobContext.open(spark, source_dir, keyed=False)
    objects = table_stream(spark, source_dir, "trail_files", TRAIL_OBJECT_SCHEMA)
    result = A.access_by_principal_day(A.flatten_events(objects))
    return _complete_stream(ctx, "access_by_principal_day", result, "event_date date, principal string, event string, events bigint")


def audit_status_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per folder day: log files, storage events and activity, updated as objects arrive."""
    ctx = JobContext.open(spark, source_dir, keyed=False)
    objects = table_stream(spark, source_dir, "trail_files", TRAIL_OBJECT_SCHEMA)
    per_object = objects.select(
        A.folder_day().alias("day"),
        A.is_log_object().alias("_log"),
        A.storage_record_count().alias("_n"),
    ).where(F.col("day").isNotNull())
    result = per_object.groupBy("day").agg(
        F.count_if(F.col("_log")).alias("log_files"),
        F.coalesce(F.sum(F.when(F.col("_log"), F.col("_n"))), F.lit(0)).cast("bigint").alias("storage_events"),
    )
    result = result.select("day", "log_files", "storage_events", (F.col("storage_events") > 0).alias("active"))
    return _complete_stream(ctx, "audit_status", result, "day date, log_files bigint, storage_events bigint, active boolean")

