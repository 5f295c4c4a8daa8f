"""Web pages as WARC archives in seekable Zstandard bundles.

A bundle is a series of independent Zstandard frames of about ``FRAME_BYTES``,
each holding whole WARC records, and ends with a seek table in the public
seekable format (a skippable frame, so ordinary tools can decompress the file).
An index maps each record to its file, its frame and its offset in the frame, so
one record can be read by decompressing one frame.

Pages with equal payloads of at least ``MIN_REVISIT_BYTES`` are stored once: the
smallest page id is a ``response`` record and the others are ``revisit`` records
that refer to it.

Tasks write to the shared folder under names of their own attempt, and only the
index of a successful attempt counts, so a repeated task does no harm.

Defined results for odd input: a null html is an empty payload; a null url
leaves out the target header; rows that repeat the smallest page id are all
responses; an empty table gives no bundles and no records.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import splittable
from cartwheel.llm.common import stored, table
from cartwheel.session import new_run_dir

MIN_REVISIT_BYTES = 100
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 512 << 20

# Seekable format: magic numbers of the skippable frame and of the footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
ENTRY = struct.Struct("<II")

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = "page_id bigint, file string, frame int, offset int, length int"
RECORD_SCHEMA = ("page_id bigint, payload_bytes bigint, payload_digest string, "
                 "record_type string, refers_to bigint")


def with_originals(pages: DataFrame) -> DataFrame:
    """Pages with their payload, its digest and, for repeats, the page that holds it."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    # Short payloads get keys of their own: they never match and spread evenly.
    records = records.withColumn("payload_key", F.when(
        F.octet_length("payload") >= MIN_REVISIT_BYTES, F.col("digest")).otherwise(
        F.concat(F.lit("page "), F.col("page_id").cast("string"))))
    repeated = records.groupBy("payload_key").agg(
        F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    return records.join(splittable(repeated), "payload_key", "left").select(
        "page_id", "url", "payload", "digest",
        F.when((F.octet_length("payload") >= MIN_REVISIT_BYTES)
               & (F.col("page_id") > F.col("original")), F.col("original")).alias("refers_to"))


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str,
                refers_to: int | None, date: str) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        safe = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        head.append(f"WARC-Target-URI: {safe}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class Bundle:
    """Writes one seekable file."""

    def __init__(self, filesystem: pafs.FileSystem, path: str):
        self.path, self.size = path, 0
        self._file = filesystem.open_output_stream(path, compression=None)
        self._compressor = zstandard.ZstdCompressor(level=3)
        self._frame = bytearray()
        self._entries: list[tuple[int, int]] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and its offset within it."""
        if self._frame and len(self._frame) + len(record) > FRAME_BYTES:
            self._flush()
        place = len(self._entries), len(self._frame)
        self._frame += record
        return place

    def _flush(self) -> None:
        packed = self._compressor.compress(bytes(self._frame))
        self._file.write(packed)
        self._entries.append((len(packed), len(self._frame)))
        self.size += len(packed)
        self._frame = bytearray()

    def close(self) -> None:
        if self._frame:
            self._flush()
        body = b"".join(ENTRY.pack(*e) for e in self._entries) + FOOTER.pack(
            len(self._entries), 0, SEEKABLE_MAGIC)
        self._file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body)
        self._file.close()


def write_bundles(records: DataFrame, folder: str) -> DataFrame:
    """Write the records of :func:`with_originals` below ``folder``; returns the stored index."""
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = pafs.FileSystem.from_uri(folder)
        filesystem.create_dir(base, recursive=True)
        task = TaskContext.get()
        name = f"{base}/pages-{task.partitionId():06d}-{task.taskAttemptId()}"
        bundle, count = None, 0
        for batch in batches:
            places = []
            for row in zip(*(column for column in batch.columns)):
                page_id, *rest = (value.as_py() for value in row)
                if bundle is None:
                    bundle = Bundle(filesystem, f"{name}-{count}.warc.zst")
                    count += 1
                record = warc_record(page_id, *rest, date)
                places.append((page_id, bundle.path, *bundle.add(record), len(record)))
                if bundle.size >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            if places:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(zip(*places), (
                        pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()))],
                    ["page_id", "file", "frame", "offset", "length"])
        if bundle is not None:
            bundle.close()

    return stored(records.select("page_id", "url", "payload", "digest", "refers_to")
                  .mapInArrow(write, INDEX_SCHEMA), "warc-index")


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and compressed size of every frame, from the footer."""
    end = file.size()
    file.seek(end - FOOTER.size)
    count, _, magic = FOOTER.unpack(file.read(FOOTER.size))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("not a seekable Zstandard file")
    file.seek(end - FOOTER.size - count * ENTRY.size)
    frames, start = [], 0
    for packed, _ in ENTRY.iter_unpack(file.read(count * ENTRY.size)):
        frames.append((start, packed))
        start += packed
    return frames


@lru_cache(maxsize=4)
def _opened(folder: str, path: str) -> tuple[pa.NativeFile, list[tuple[int, int]]]:
    filesystem, _ = pafs.FileSystem.from_uri(folder)
    file = filesystem.open_input_file(path)
    return file, seek_table(file)


def read_frame(folder: str, path: str, frame: int) -> bytes:
    file, frames = _opened(folder, path)
    start, packed = frames[frame]
    file.seek(start)
    return zstandard.ZstdDecompressor().decompress(file.read(packed))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every WARC record in ``data``."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        start = end + 4
        at = start + int(headers["Content-Length"])
        yield headers, data[start:at]
        at += 4


def _page(uri: str | None) -> int | None:
    return None if uri is None else int(uri.removeprefix("<urn:page:").removesuffix(">"))


def read_bundles(index: DataFrame, folder: str) -> DataFrame:
    """One row per record of the indexed bundles, read frame by frame.

    Sizes and digests of responses are those of the payload as read; revisits
    carry them in their headers.
    """
    spark = index.sparkSession

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, frame in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                for headers, block in parse_records(read_frame(folder, path, frame)):
                    http, payload = block.split(b"\r\n\r\n", 1)
                    if headers["WARC-Type"] == "response":
                        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    else:
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                    rows.append((_page(headers["WARC-Record-ID"]), size, digest,
                                 headers["WARC-Type"], _page(headers.get("WARC-Refers-To"))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(zip(*rows), (
                        pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    # A fixed number of partitions: the few small rows stand for large frames.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (index.select("file", "frame").distinct().repartition(partitions, "file", "frame")
            .sortWithinPartitions("file", "frame").mapInArrow(read, RECORD_SCHEMA))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    folder = new_run_dir(spark, "warc-bundles")
    return read_bundles(write_bundles(with_originals(table(spark, root, "pages")), folder), folder)
