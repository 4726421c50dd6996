"""Archives give back every page, share equal payloads and do not depend on the layout."""

import gzip
import hashlib
import os

from phi_lakehouse.llm import warc

LONG = "<p>é</p>" * 200


def expected(rows):
    shared = {}
    for page, _, html in rows:
        if len((html or "").encode()) >= 1000:
            shared.setdefault(html, []).append(page)
    for page, _, html in rows:
        payload = (html or "").encode()
        pages = shared.get(html, [page])
        top = max((p for p in pages if p is not None), default=page)
        kind = ("response", None) if page == top or len(pages) == 1 else ("revisit", top)
        yield page, len(payload), hashlib.sha1(payload).hexdigest(), *kind


ROWS = [(i, f"http://h/{i}", f"<html>{i % 7}" + "x" * (i % 3 * 900)) for i in range(300)] + [
    (1000, "http://a/b c\r\nX: y", LONG), (1001, None, LONG), (1001, None, LONG), (1002, "u", None), (1003, "u", ""),
    (1001, "u", "other"), (None, "u", LONG), (5, "u", "HTTP\r\n\r\nWARC/1.1\r\n\r\n"),
]


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string")
    pages.repartition(3).write.parquet(f"{scratch}/pages.parquet")
    got = [tuple(r) for r in warc.archived_pages(spark, scratch).collect()]
    assert sorted(got, key=str) == sorted(expected(ROWS), key=str)


def test_same_files_for_any_layout(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "_RANGE_BYTES", 50_000)
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string")
    one = warc.write_archives(pages.repartition(5), scratch + "/one", file_bytes=2000).collect()
    two = warc.write_archives(pages.coalesce(1).orderBy("html"), scratch + "/two", file_bytes=2000).collect()
    assert sorted(one) == sorted(two) and len(one) > 5
    assert not [f for f in os.listdir(scratch + "/one") if f.startswith("_temporary")]
    name = one[0]["file"]
    assert gzip.open(f"{scratch}/one/{name}").read(8) == b"WARC/1.1"


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert warc.archived_pages(spark, scratch).collect() == []
