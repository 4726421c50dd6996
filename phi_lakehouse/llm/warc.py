"""Web archives: pages written as sharded WARC files, and read back.

The writer is deterministic: the same pages give the same files, byte for byte, on any
cluster.  Pages are sorted by id into ranges; each range is one stream of records that rolls
to a new file once the compressed size passes a limit.  Record ids, headers and digests are
made from the content.  A task writes under a temporary name of its own and renames the
finished file, and readers go by a manifest that is committed last, so files of lost or
repeated tasks never count.

A payload that several pages share is stored once; the others are revisit records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phi_lakehouse.llm.batches import read_table
from phi_lakehouse.session import checkpoint_root, new_run_id

#: Smaller payloads are always stored.
MIN_SHARED_BYTES = 1000
#: Payload bytes of one range of pages, as long as there are no more than ``_MOST_RANGES``.
_RANGE_BYTES = 16 << 20
_MOST_RANGES = 4000
#: Sampled ids for each range, from which the ranges' bounds are taken.
_SAMPLES = 20

_MANIFEST = "file string, records long, bytes long, sha1 string"
_RECORD = "page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long, uri string"
_NAMESPACE = uuid.UUID(int=0)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'{page_id}:{digest}')}>"


def _base32(digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit of page ``refers_to``."""
    digest = hashlib.sha1(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%-._~"),
        "WARC-Payload-Digest": _base32(digest),
        "WARC-Block-Digest": _base32(hashlib.sha1(block).hexdigest()),
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": None if refers_to is None else _record_id(refers_to, digest),
        "X-Page-ID": page_id,
        "X-Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


class _Shard:
    """Writes the records of one range of pages to files of limited size."""

    def __init__(self, folder: str, number: int, file_bytes: int):
        self.files, self.root = fs.FileSystem.from_uri(folder)
        self.number, self.file_bytes, self.rolled, self.out = number, file_bytes, 0, None

    def write(self, record: bytes) -> Iterator[tuple]:
        if self.out is None:
            self.temporary = posixpath.join(self.root, f"_temporary-{uuid.uuid4().hex}")
            self.out = self.files.open_output_stream(self.temporary)
            self.sha1, self.records, self.bytes = hashlib.sha1(), 0, 0
        packed = gzip.compress(record, 6, mtime=0)
        self.out.write(packed)
        self.sha1.update(packed)
        self.records += 1
        self.bytes += len(packed)
        if self.bytes >= self.file_bytes:
            yield from self.close()

    def close(self) -> Iterator[tuple]:
        if self.out is not None:
            self.out.close()
            self.out = None
            name = f"pages-{self.number:05d}-{self.rolled:05d}.warc.gz"
            self.files.move(self.temporary, posixpath.join(self.root, name))
            self.rolled += 1
            yield name, self.records, self.bytes, self.sha1.hexdigest()


def _range_bounds(pages: DataFrame) -> list[int]:
    """Page ids that part the pages into ranges of about equal size; equal for equal tables.

    The ids are a sample by hash, so it does not depend on how the table is stored.
    """
    size = pages.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length("html")), F.lit(0)).alias("bytes")).first()
    ranges = min(_MOST_RANGES, size["bytes"] // _RANGE_BYTES + 1)
    every = max(1, size["rows"] // (ranges * _SAMPLES))
    sample = pages.select("page_id").distinct().where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0)
    ids = sorted(r[0] for r in sample.collect() if r[0] is not None)
    return sorted({ids[i * len(ids) // ranges] for i in range(1, ranges)}) if ids else []


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", file_bytes: int = 256 << 20) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) as WARC files into the new ``folder``.

    Returns the manifest, one row a file; it is stored in ``folder/_manifest``.  Of equal
    payloads of at least ``MIN_SHARED_BYTES``, the page with the largest id holds the payload.
    Null html is an empty payload; a null id or URL is left out of the record; repeated rows
    give repeated records; further columns are ignored.  ``folder`` is a path or URI that all
    executors can write to.
    """
    spark = pages.sparkSession
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    )
    bounds = F.array(*[F.lit(b) for b in _range_bounds(pages)]).cast("array<bigint>")
    digests = pages.where(F.octet_length("html") >= MIN_SHARED_BYTES).select("page_id", F.sha1(F.col("html").cast("binary")).alias("digest"))
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(shared.drop("n"), "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
    # What a page refers to comes just before the page itself, so payloads are shuffled once.
    stream = revisits.select("page_id", "digest", "refers_to", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html")).union(
        pages.select("page_id", F.lit(None).cast("string"), F.lit(None).cast("long"), "url", "html")
    )
    number = F.size(F.filter(bounds, lambda b: b <= F.coalesce("page_id", F.lit(-(2**63)))))
    sorted_stream = stream.withColumn("shard", number).repartition("shard").sortWithinPartitions(
        "shard", "page_id", F.col("html").isNotNull(), "url", "html"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, page, refers, done = None, None, {}, []
        for batch in batches:
            for row in zip(*[batch.column(c).to_pylist() for c in ("shard", "page_id", "digest", "refers_to", "url", "html")]):
                number, page_id, digest, refers_to, url, html = row
                if shard is None or shard.number != number:
                    done += shard.close() if shard else []
                    shard, refers, page = _Shard(folder, number, file_bytes), {}, None
                if page != (page_id,):
                    page, refers = (page_id,), {}
                if html is None:
                    refers[digest] = refers_to
                    continue
                payload = html.encode("utf-8")
                source = refers.get(hashlib.sha1(payload).hexdigest()) if refers else None
                done += shard.write(make_record(page_id, url, payload, source, date))
        done += shard.close() if shard else []
        names = ["file", "records", "bytes", "sha1"]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(names, d)) for d in done], pa.schema(zip(names, (pa.string(), pa.int64(), pa.int64(), pa.string())))
        )

    sorted_stream.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/_manifest")
    return spark.read.parquet(f"{folder}/_manifest")


def _parse(stream) -> Iterator[tuple]:
    """The records of an uncompressed archive, with their payload digests checked."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        stream.read(4)
        head, _, payload = block.partition(b"\r\n\r\n")
        size = int(next(line for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")).split(b":")[1])
        digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
        if headers["warc-type"] == "response" and (hashlib.sha1(payload).hexdigest() != digest or len(payload) != size):
            raise ValueError(f"damaged payload in {headers['warc-record-id']}")
        number = lambda name: int(headers[name]) if name in headers else None
        yield (
            number("x-page-id"), headers["warc-type"], size, digest, number("x-refers-to-page-id"),
            headers.get("warc-target-uri"),
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives that the manifest of ``folder`` lists."""
    listed = spark.read.parquet(f"{folder}/_manifest").select("file")
    names = _RECORD.replace(" long", "").replace(" string", "").split(", ")
    types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with files.open_input_stream(posixpath.join(root, name), compression=None) as raw, gzip.open(raw) as stream:
                    rows = list(_parse(stream))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    # Names are few bytes but much work, so their number of tasks is set and not left to their size.
    return listed.repartition(max(1, listed.count()), "file").mapInArrow(read, _RECORD)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives every page and returns what the archives hold, read back from the files."""
    folder = f"{checkpoint_root(spark)}/archives/{new_run_id()}"
    write_archives(read_table(spark, source_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
