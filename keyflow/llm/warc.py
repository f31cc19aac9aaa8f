"""WARC archives in seekable Zstandard files.

An archive is a row of independent Zstandard frames, each of several whole
records, and ends with a seek table: a frame that other readers skip, with the
size of every frame before and after decompression. A record is found by its
frame's number and its place within the frame, so that reading one record
decompresses one frame.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.saved import lookup, new_folder, saved

# Equal payloads of fewer bytes are stored again rather than referred to.
REVISIT_BYTES = 1000
# A frame is closed at this many bytes of records, an archive at this many compressed.
FRAME_BYTES = 1 << 18
ARCHIVE_BYTES = 1 << 28

_TABLE_MAGIC, _FOOTER_MAGIC = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Pages carry no time of capture, so every record has this one.
_DATE = "2024-01-01T00:00:00Z"
INDEX = "id long, archive string, frame long, start long, size long"


def _name(page: int) -> str:
    return f"<urn:page:{page}>"


def record(page: int, url: str | None, payload: bytes, digest: bytes, first: int | None) -> bytes:
    """One WARC record: a response, or a revisit of the page ``first``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: {_name(page)}",
        f"WARC-Date: {_DATE}",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else f'urn:page:{page}'}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first is not None:
        head += [f"WARC-Refers-To: {_name(first)}", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(raw: bytes) -> dict[str, object]:
    """What a record says; the digest of a response is taken from its payload."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stored = fields["WARC-Type"] == "response"
    digest = hashlib.sha1(payload).digest() if stored else base64.b32decode(fields["WARC-Payload-Digest"][5:])
    number = {name: int(fields[name][10:-1]) for name in ("WARC-Record-ID", "WARC-Refers-To") if name in fields}
    return {
        "id": number["WARC-Record-ID"],
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest.hex(),
        "record_type": fields["WARC-Type"],
        "refers_to": number.get("WARC-Refers-To"),
        "payload": payload if stored else None,
    }


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The closing frame: (compressed, decompressed) bytes of every frame before it."""
    body = b"".join(struct.pack("<II", *each) for each in sizes) + struct.pack("<IBI", len(sizes), 0, _FOOTER_MAGIC)
    return struct.pack("<II", _TABLE_MAGIC, len(body)) + body


def frame_places(archive: pa.NativeFile) -> list[tuple[int, int]]:
    """(position, compressed size) of every frame, from the seek table at the end."""
    end = archive.size()
    archive.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", archive.read(9))
    if magic != _FOOTER_MAGIC:
        raise ValueError("the archive has no seek table")
    archive.seek(end - 9 - 8 * count)
    places, at = [], 0
    for size, _ in struct.iter_unpack("<II", archive.read(8 * count)):
        places.append((at, size))
        at += size
    return places


def address(path: str) -> str:
    """A folder of Hadoop's as Arrow writes it: s3a and s3n are its names for s3."""
    return re.sub("^s3[an]:", "s3:", path) if ":/" in path else f"file://{path}"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(address(path))


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root)
        packer, out, frames, waiting, held = zstandard.ZstdCompressor(level=3), None, [], [], 0
        name = ""

        def close_frame() -> pa.RecordBatch:
            nonlocal waiting, held
            raw = b"".join(each for _, each in waiting)
            packed = packer.compress(raw)
            out.write(packed)
            frames.append((len(packed), len(raw)))
            rows, at = [], 0
            for page, each in waiting:
                rows.append((page, name, len(frames) - 1, at, len(each)))
                at += len(each)
            waiting, held = [], 0
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["id", "archive", "frame", "start", "size"])

        def close_archive() -> None:
            nonlocal out, frames
            out.write(seek_table(frames))
            out.close()
            out, frames = None, []

        for batch in batches:
            for row in batch.to_pylist():
                if out is None:  # an attempt that is repeated writes files of its own
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                waiting.append((row["id"], record(row["id"], row["url"], row["payload"], row["digest"], row["first"])))
                held += len(waiting[-1][1])
                if held >= FRAME_BYTES:
                    yield close_frame()
                    if sum(size for size, _ in frames) >= ARCHIVE_BYTES:
                        close_archive()
        if waiting:
            yield close_frame()
        if out is not None:
            close_archive()

    return run


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a WARC record for every page and return the index: (id, archive, frame, start, size).

    The payload is the html in UTF-8, empty for null. Of pages with equal
    payloads of 1,000 bytes or more, the one with the largest id is stored as a
    response and the others as revisits of it. ``archive`` is a file in
    ``folder``, which all executors must share; every task writes its own, and
    the index names those of the attempts that counted. A page without a url
    has its id for one; rows without an id are left out."""
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).where("id is not null")
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    large = F.octet_length("payload") >= REVISIT_BYTES
    firsts = rows.where(large).groupBy(F.col("digest").alias("of")).agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(lookup(firsts, "payloads"), large & (F.col("digest") == F.col("of")), "left")
    first = F.when(F.col("first") != F.col("id"), F.col("first"))
    return saved(rows.select("id", "url", "payload", "digest", first.alias("first")).mapInArrow(_write(folder), INDEX), "warc-index")


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        archive, name, places, frame, raw = None, None, [], None, b""
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["archive"] != name:
                    name, frame = row["archive"], None
                    archive = store.open_input_file(f"{root}/{name}")
                    places = frame_places(archive)
                if row["frame"] != frame:
                    frame = row["frame"]
                    archive.seek(places[frame][0])
                    raw = zstandard.ZstdDecompressor().decompress(archive.read(places[frame][1]))
                found.append(parse(raw[row["start"] : row["start"] + row["size"]]))
            yield pa.RecordBatch.from_pylist(found, schema=_RECORDS)

    return run


_RECORDS = pa.schema(
    [("id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records of some or all rows of an index from the archives.

    Returns (id, payload_bytes, payload_digest, record_type, refers_to,
    payload). A revisit has the size and digest of the full payload, which is
    null there and stored with the page it refers to. Rows in the order of the
    index open every frame once."""
    kind = "id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return index.mapInArrow(_read(folder), kind)


def archived_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Archive all pages in a new shared folder and describe each record as read back."""
    folder = new_folder(pages.sparkSession, "warc")
    found = read_records(write_archives(pages, folder, id_col, url_col, html_col), folder)
    return found.drop("payload").withColumnRenamed("id", id_col)
