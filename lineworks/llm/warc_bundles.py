"""Web pages as WARC records in seekable Zstandard files.

Records are grouped into independent frames of some 256 KB.  Each file ends in
a seek table, a frame that decompressors skip, with the sizes of all frames.
An index maps each page to its file, its frame and its place in the frame, so
one page is read without decompressing another frame.

Pages with equal payloads share one ``response`` record, that of the smallest
page id; the others are ``revisit`` records that refer to it and hold no
payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.llm.shared_files import new_file, open_file
from lineworks.session import materialize, scratch_path

FRAME_BYTES = 1 << 18
READ_BYTES = 1 << 24
# The seekable format: number of the skippable frame, and of the table's last four bytes.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX = "page_id long, file string, frame long, offset long, length long"
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _urn(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _record(page: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (payload if first is None else b"")
    fields = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {_urn(page)}", f"WARC-Date: {date}"]
    if url:
        fields.append("WARC-Target-URI: " + "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in url))
    if first is not None:
        fields += [f"WARC-Refers-To: {_urn(first)}", f"WARC-Profile: {PROFILE}"]
    fields += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> None:
    """Write a record per row of ``pages`` (``page_id, url, html``) below ``folder``, which all executors share.

    Payloads shorter than ``min_bytes`` are always written in full.  A null
    html is an empty payload.  Rows that repeat both id and html get records
    of the same kind.  A null id counts as greater than any other.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    known = materialize(rows.where(F.octet_length("html") >= min_bytes).select("page_id", "digest"), "digests")
    first = known.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null").drop("n")
    again = known.distinct().join(first, "digest").where(~F.col("page_id").eqNullSafe(F.col("first")))
    again = materialize(again.toDF("same", "page", "first"), "revisits")
    joined = rows.join(again, (F.col("digest") == F.col("same")) & F.col("page_id").eqNullSafe(F.col("page")), "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3)
        path, file, sizes, frame, index = "", None, [], bytearray(), []

        def end_frame() -> None:
            packed = pack.compress(bytes(frame))
            file.write(packed)
            sizes.append((len(packed), len(frame)))
            frame.clear()

        for batch in batches:
            for page, url, text, digest, refers in zip(*(c for c in batch.columns)):
                if file is None:
                    path, file = new_file(folder, ".warc.zst")
                digest = base64.b32encode(bytes.fromhex(digest.as_py())).decode()
                record = _record(page.as_py(), url.as_py(), text.as_py().encode(), digest, refers.as_py(), date)
                index.append({"page_id": page.as_py(), "file": path, "frame": len(sizes), "offset": len(frame), "length": len(record)})
                frame += record
                if len(frame) >= FRAME_BYTES:
                    end_frame()
            if index:
                yield pa.RecordBatch.from_pylist(index, pa.schema([(k, pa.string() if k == "file" else pa.int64()) for k in index[0]]))
                index.clear()
        if file is not None:
            if frame:
                end_frame()
            table = b"".join(struct.pack("<II", *x) for x in sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE)
            file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
            file.close()

    joined.select("page_id", "url", "html", "digest", "first").mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")


def frames(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and length of each frame, from the seek table at the end of a file."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(size - 9 - 8 * count)
    lengths = [x[0] for x in struct.iter_unpack("<II", file.read(8 * count))]
    starts = [0]
    for length in lengths:
        starts.append(starts[-1] + length)
    return list(zip(starts, lengths))


def _page_of(urn: bytes | None) -> int | None:
    digits = (urn or b"").removeprefix(b"<urn:page:").removesuffix(b">")
    return int(digits) if digits else None


def _parsed(data: bytes) -> Iterator[dict]:
    """The records of a frame; a payload that differs from its digest is an error."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(b": ", 1) for line in data[at:body].split(b"\r\n")[1:] if line)
        at = body + int(fields[b"Content-Length"]) + 4
        head, _, payload = data[body : at - 4].partition(b"\r\n\r\n")
        digest = fields[b"WARC-Payload-Digest"].removeprefix(b"sha1:").decode()
        kind = fields[b"WARC-Type"].decode()
        if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {fields[b'WARC-Record-ID'].decode()} differs from its digest")
        yield {
            "page_id": _page_of(fields[b"WARC-Record-ID"]), "payload_bytes": int(head.rpartition(b"Content-Length: ")[2]),
            "payload_digest": digest, "record_type": kind, "refers_to": _page_of(fields.get(b"WARC-Refers-To")),
            "payload": payload if kind == "response" else None,
        }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of ``write_archives``: ``page_id, payload_bytes, payload_digest, record_type, refers_to, payload``.

    Size and digest are those of the full payload, also for revisits, whose
    ``payload`` is null.
    """
    names = [x.split()[0] for x in _RECORD.split(", ")]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()])))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for path in (x for batch in batches for x in batch.column(0).to_pylist()):
            with open_file(path) as file:
                rows, size = [], 0
                for start, length in frames(file):
                    file.seek(start)
                    data = unpack.decompress(file.read(length))
                    rows += _parsed(data)
                    size += len(data)
                    if size >= READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = materialize(spark.read.parquet(f"{folder}/index").select("file").distinct(), "archives")
    return files.repartition(max(1, files.count()), "file").mapInArrow(read, _RECORD)


def read_page(spark: SparkSession, folder: str, page_id: int) -> dict | None:
    """One record, found by the index and read from its frame alone; None if there is none."""
    place = spark.read.parquet(f"{folder}/index").where(F.col("page_id") == page_id).first()
    if place is None:
        return None
    with open_file(place["file"]) as file:
        start, length = frames(file)[place["frame"]]
        file.seek(start)
        data = zstandard.ZstdDecompressor().decompress(file.read(length))
    return next(_parsed(data[place["offset"] : place["offset"] + place["length"]]))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ``pages`` table and describe its records as read back."""
    folder = scratch_path(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(spark, folder).drop("payload")
