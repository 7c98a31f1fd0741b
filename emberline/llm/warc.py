"""WARC archives: one gzip member per record, written by Spark and read in byte ranges.

Writing: pages with equal payloads keep one full ``response`` record, that of
the largest page id; the others become ``revisit`` records that refer to it.
Files are committed by Spark's own writer, so a lost task leaves no half file.

Reading: a task owns the records that begin inside its byte range.  It scans
for the gzip magic, accepts a place only if the member found there decodes to a
WARC header, and reads its last record past the end of the range.

Defined results: a null payload is empty; a null url leaves the target out; a
null page id is written and read back as null; rows repeated with one page id
are written once each.  Columns other than these are not written.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.sources.tables import input_table, scratch_path

MAGIC = b"\x1f\x8b\x08"
CHUNK = 64 << 10
RECORD_ID = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool,
           date: str) -> bytes:
    """One WARC record around an HTTP response; a revisit keeps the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": f"<{RECORD_ID}{refers_to}>" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    """A gzip member, followed by an empty one where its last byte would not be zero.

    The last byte is the top byte of the length, so only records of 16 MiB and
    more need the empty member.
    """
    def gz(x: bytes) -> bytes:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        return packer.compress(x) + packer.flush()

    packed = gz(data)
    return packed if packed.endswith(b"\0") else packed + gz(b"")


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as WARC files under ``path``.

    Payloads of at least ``min_revisit_bytes`` are stored once; shorter ones
    are always stored.  ``date`` is the time of the records.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    full = rows.where(F.length("payload") >= min_revisit_bytes).groupBy(F.col("digest")).agg(F.max("page_id").alias("full_id"))
    told = rows.join(full, "digest", "left").select(
        "page_id", "url", "payload", "full_id",
        (F.col("full_id").isNotNull() & ~F.col("full_id").eqNullSafe(F.col("page_id"))).alias("revisit"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                rows = zip(*(c.to_pylist() for c in batch.slice(i, 256).columns), strict=True)
                # The writer ends every row with a zero byte, here the last one of the member.
                packed = [member(record(*row, date))[:-1] for row in rows]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], names=["value"])

    told.mapInArrow(pack, "value binary").select(F.col("value").cast("string")) \
        .write.option("lineSep", "\0").option("compression", "none").text(path)


def members(file: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    """Decoded WARC records whose gzip member begins at ``start`` or later and before ``end``."""
    file.seek(start)
    base, buffer = start, file.read(CHUNK)
    while True:
        i = buffer.find(MAGIC)
        if i < 0:
            more = file.read(CHUNK)
            base += max(0, len(buffer) - 2)
            if not more or base >= end:
                return
            buffer = buffer[-2:] + more
            continue
        at = base + i
        if at >= end:
            return
        decoder, parts, feed, used = zlib.decompressobj(31), [], buffer[i:], 0
        try:
            while True:
                parts.append(decoder.decompress(feed))
                used += len(feed)
                if len(parts[0]) >= 5 and not parts[0].startswith(b"WARC/"):
                    raise zlib.error("no record")
                if decoder.eof:
                    break
                if not (feed := file.read(CHUNK)):
                    raise zlib.error("cut off")
        except zlib.error:
            file.seek(at + 1)
            base, buffer = at + 1, file.read(CHUNK)
            continue
        base, buffer = at + used - len(decoder.unused_data), decoder.unused_data
        if (data := b"".join(parts)).startswith(b"WARC/"):
            yield data


def parsed(data: bytes) -> tuple:
    """The columns of ``RECORD_SCHEMA`` from a record."""
    def fields(head: bytes) -> dict[str, str]:
        pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        return {k.strip().lower(): v.strip() for k, _, v in pairs}

    def number(reference: str | None) -> int | None:
        digits = (reference or "").strip("<>").removeprefix(RECORD_ID)
        return int(digits) if re.fullmatch(r"-?[0-9]+", digits) else None

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    own = (number(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"])
    if warc["warc-type"] == "revisit":
        return (*own, number(warc.get("warc-refers-to")), int(fields(http)["content-length"]),
                warc["warc-payload-digest"].removeprefix("sha1:"), None)
    return *own, None, len(payload), payload_digest(payload), payload


def read_archive(spark: SparkSession, path: str, range_mb: int = 16, payloads: bool = True) -> DataFrame:
    """The response and revisit records of the WARC files under ``path``, see ``RECORD_SCHEMA``.

    ``payloads=False`` leaves the payloads null when only their lengths and
    digests are wanted.  Other record types are skipped.
    """
    step = range_mb << 20
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    ranges = files.select("path", F.explode(F.expr(f"sequence(0L, length - 1, {step}L)")).alias("start")) \
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                       ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("payload", pa.binary())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), types, strict=True)], schema=types)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            store, name = pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", row["path"]))
            with store.open_input_file(name) as file:
                rows, held = [], 0
                for data in members(file, row["start"], row["start"] + step):
                    found = parsed(data)
                    if found[2] not in ("response", "revisit"):
                        continue
                    rows.append(found if payloads else (*found[:-1], None))
                    held += len(data) if payloads else 100
                    if held > 4 << 20:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return ranges.mapInArrow(scan, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC files and list the records read back from them."""
    path = scratch_path(spark, "warc")
    write_archive(input_table(spark, tables_dir, "pages"), path)
    return read_archive(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
