"""Deduplicated WARC archives.

Only headers - page id, payload digest and size - are grouped by digest to
find the original response of each payload. The pages are then joined with it
and written with fresh headers: the original as a ``response`` with its
payload, every other page with that payload as a ``revisit`` that names it.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shards import new_file, open_file
from strata.llm.storage import stored
from strata.session import fresh_dir

MIN_PAYLOAD_BYTES = 0
ARCHIVE_DATE = "2026-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(pages: DataFrame, min_bytes: int = MIN_PAYLOAD_BYTES) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``original`` of every page.

    ``original`` is the smallest ``page_id`` with an equal payload of at least
    ``min_bytes``, the page's own id for a response. A NULL ``html`` is an empty payload.
    Rows that repeat a page are all responses, as is a page without an id.
    """
    records = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                           F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload")
                           ).withColumn("digest", F.sha1("payload"))
    originals = stored(records.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
                       .agg(F.min("page_id").alias("original")), "originals")
    return records.join(originals, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id").isNotNull(), F.coalesce("original", "page_id")).alias("original"))


def _record(page_id: int | None, url: str | None, payload: bytes, original: int | None) -> bytes:
    revisit = original != page_id
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Date": ARCHIVE_DATE,
        "WARC-Payload-Digest": f"sha1:{b32encode(hashlib.sha1(payload).digest()).decode()}",
        "X-Payload-Length": len(payload),
    }
    if revisit:
        headers |= {"WARC-Refers-To": f"<urn:page:{original}>", "WARC-Profile": PROFILE}
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if revisit else payload)
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write resolved records, one compressed archive a task and one member a record.
    Returns the archives' names."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        with new_file(folder, name) as file:
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    file.write(gzip.compress(_record(*row), compresslevel=1, mtime=0))
        yield pa.record_batch([pa.array([name])], names=["archive"])

    return stored(records.mapInArrow(write, "archive string"), "archives")


def _members(file: pa.NativeFile, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    data, record, inflate = file.read(chunk), [], zlib.decompressobj(31)
    while data:
        record.append(inflate.decompress(data))
        data = inflate.unused_data
        if inflate.eof:
            yield b"".join(record)
            record, inflate = [], zlib.decompressobj(31)
        data = data or file.read(chunk)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of all archives: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``.

    Size and digest of a response are taken from its payload; a revisit has them in its headers.
    There are as many partitions as archives, which adaptive execution would merge by the size of their names.
    """
    def page(name: str | None) -> int | None:
        number = (name or "").removeprefix("<urn:page:").rstrip(">")
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                rows = []
                for record in _members(open_file(folder, archive)):
                    head, _, body = record.partition(b"\r\n\r\n")
                    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                    size, digest = int(headers["X-Payload-Length"]), headers["WARC-Payload-Digest"]
                    if headers["WARC-Type"] == "response":
                        payload = body[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]
                        size, digest = len(payload), f"sha1:{b32encode(hashlib.sha1(payload).digest()).decode()}"
                    rows.append({"page_id": page(headers["WARC-Record-ID"]), "payload_bytes": size,
                                 "payload_digest": digest.removeprefix("sha1:"), "record_type": headers["WARC-Type"],
                                 "refers_to": page(headers.get("WARC-Refers-To"))})
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64())]))

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return archives.repartition(max(archives.count(), 1), "archive").mapInArrow(read, schema)


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to deduplicated archives and read those back."""
    folder = f"{fresh_dir(spark, 'archives')}/files"
    records = resolve_revisits(spark.read.parquet(f"{tables}/pages.parquet"))
    return read_archives(write_archives(records, folder), folder)
