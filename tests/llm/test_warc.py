"""WARC archives: round trip, single records, and the seek table."""

import hashlib
import os

import zstandard

from keyflow.llm import warc


def expected(rows):
    out, last = set(), {}
    for page, _, html in rows:
        last[html or ""] = max(page, last.get(html or "", page))
    for page, _, html in rows:
        data = (html or "").encode()
        again = len(data) >= 1000 and last[html] != page
        out.add((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", last[html] if again else None))
    return out


# Made-up pages: repeats above and below the size limit, and odd urls and texts.
PAGES = [
    *((i, f"http://a.example/{i}", "<p>" + "same " * 300) for i in range(40)),
    *((50 + i, "http://b.example/", "short") for i in range(5)),
    (60, None, None),
    (61, "bad url\r\nWARC-Type: x", ""),
    (62, "http://é.example/ü", "é" * 500),
    (63, "", "é" * 500),
    (64, "u", "x\r\n\r\ny\r\n\r\nWARC/1.1\r\n" * 30000),
    (65, "u", "x" * 999),
    (66, "u", "x" * 999),
]


def test_round_trip(spark):
    pages = spark.createDataFrame([(*p, 1) for p in PAGES], "page_id long, url string, html string, size int").repartition(3)
    assert {tuple(r) for r in warc.archived_pages(pages).collect()} == expected(PAGES)
    assert warc.archived_pages(pages.limit(0)).count() == 0


def test_pages_of_the_test_data(spark, mid_root):
    pages = spark.read.parquet(f"{mid_root}/pages.parquet")
    assert {tuple(r) for r in warc.archived_pages(pages).collect()} == expected([tuple(r) for r in pages.collect()])


def test_one_record_and_plain_readers(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    index = warc.write_archives(pages, str(tmp_path))
    one = warc.read_records(index.where("id = 64"), str(tmp_path)).collect()
    assert [bytes(r.payload).decode() for r in one] == [PAGES[-3][2]]
    total = 0
    for name in os.listdir(tmp_path):  # the frames follow each other, and the seek table is skipped
        with open(tmp_path / name, "rb") as f:
            data = zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()
        total += data.count(b"WARC-Record-ID: <urn:page:")
    assert total == len(PAGES)


def test_stores_are_named_as_arrow_names_them():
    assert warc.address("s3a://bucket/a b") == "s3://bucket/a b"
    assert warc.address("/shared/s3a:x") == "file:///shared/s3a:x"
    assert warc.address("file:/shared") == "file:/shared"
