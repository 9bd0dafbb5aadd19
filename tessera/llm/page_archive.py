"""Keep web pages as WARC records in seekable Zstandard bundles.

A bundle is a file of independent frames of about a megabyte, each with whole
records, and a seek table in a last frame that other readers skip. Any Zstandard
tool unpacks a bundle to an ordinary WARC file. The index maps each record to
its bundle, frame and place in the unpacked frame, so that a record is read by
unpacking one frame.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from struct import pack, unpack
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_run_dir, write_and_reload

#: Marks of a frame to skip, and of a seek table, in the seekable Zstandard format.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 30
FRAMES_PER_TASK = 256
INDEX = "page_id bigint, bundle string, frame int, at bigint"
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The store of a folder and the folder's path in it; Hadoop's names of stores are understood."""
    folder = re.sub(r"^s3[an]://", "s3://", folder)
    return fs.FileSystem.from_uri(re.sub(r"^(file|dbfs):/+", lambda m: "/" if m[1] == "file" else "/dbfs/", folder))


class BundleWriter:
    """Writes records to one bundle, frame by frame."""

    def __init__(self, out: BinaryIO):
        self.out, self.written = out, 0
        self.sizes: list[tuple[int, int]] = []
        self.records, self.filled = [], 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame and its place there."""
        if self.filled + len(record) > FRAME_BYTES:
            self.end_frame()
        self.records.append(record)
        self.filled += len(record)
        return len(self.sizes), self.filled - len(record)

    def end_frame(self) -> None:
        if self.records:
            frame = zstandard.ZstdCompressor(level=3, write_checksum=True).compress(b"".join(self.records))
            self.out.write(frame)
            self.written += len(frame)
            self.sizes.append((len(frame), self.filled))
            self.records, self.filled = [], 0

    def close(self) -> None:
        """End the last frame and write the seek table: the sizes of all frames, their number and a mark."""
        self.end_frame()
        table = b"".join(pack("<II", *sizes) for sizes in self.sizes) + pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.out.write(pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        end = source.size()
        source.seek(end - 9)
        frames, flags, mark = unpack("<IBI", source.read(9))
        if mark != SEEKABLE:
            raise ValueError("no seek table at the end of the bundle")
        width = 12 if flags & 0x80 else 8  # with checksums or without
        source.seek(end - 9 - frames * width)
        table = source.read(frames * width)
        self.starts, self.sizes = [0], []
        for i in range(frames):
            packed, size = unpack("<II", table[i * width : i * width + 8])
            self.starts.append(self.starts[-1] + packed)
            self.sizes.append(size)

    def frame(self, number: int) -> bytes:
        self.source.seek(self.starts[number])
        packed = self.source.read(self.starts[number + 1] - self.starts[number])
        return zstandard.ZstdDecompressor().decompress(packed, max_output_size=self.sizes[number])


def page_uri(page_id: int | None) -> str:
    return f"urn:x-page:{'' if page_id is None else page_id}"


def page_record(page_id: int | None, url: str | None, date: str, digest: str, size: int, payload: bytes | None, refers_to: int | None) -> bytes:
    """A WARC record: the answer with its payload, or where an equal one is if ``payload`` is None."""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = answer + (payload or b"")
    fields = [
        "WARC/1.1", f"WARC-Type: {'revisit' if payload is None else 'response'}", f"WARC-Record-ID: <{page_uri(page_id)}>", f"WARC-Date: {date}",
        # White space and control characters would end the field.
        f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127)))) if url else page_uri(page_id)}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if payload is None:
        fields += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{page_uri(refers_to)}>"]
    return "\r\n".join([*fields, "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(frame: bytes, at: int) -> tuple:
    """The record at a place of an unpacked frame, in the columns of ``RECORDS``.

    Size and digest of a response are those of the payload that is there.
    """
    head = frame.index(b"\r\n\r\n", at)
    fields = dict(line.split(": ", 1) for line in frame[at:head].decode().split("\r\n")[1:])
    block = frame[head + 4 : head + 4 + int(fields["Content-Length"])]
    answer, payload = block.split(b"\r\n\r\n", 1)
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(re.search(rb"Content-Length: (\d+)", answer)[1])
    response = fields["WARC-Type"] == "response"
    if response and (size, digest) != (len(payload), sha1(payload).hexdigest()):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    ids = [re.fullmatch(r"<urn:x-page:(-?\d*)>", fields.get(name, "<urn:x-page:>"))[1] for name in ("WARC-Record-ID", "WARC-Refers-To")]
    page_id, refers_to = (int(x) if x else None for x in ids)
    return page_id, fields["WARC-Target-URI"], fields["WARC-Type"], refers_to, size, digest, payload if response else None


def with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``page_id, url, size, digest, payload, refers_to`` of each page.

    Of equal payloads of at least ``min_bytes`` the one with the largest id stays,
    and the others have its id in ``refers_to`` and no payload.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumns(
        {"size": F.octet_length("payload").cast("long"), "digest": F.sha1("payload")})
    originals = (rows.filter(F.col("size") >= min_bytes).groupBy(F.col("digest").alias("key"))
                 .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    # Small payloads have no original to find, so they are dealt by their ids.
    key = F.when(F.col("size") >= min_bytes, F.col("digest")).otherwise(F.concat(F.lit("small "), F.hash("page_id", "url").cast("string")))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    return (rows.withColumn("key", key).join(originals, "key", "left").withColumn("refers_to", refers_to)
            .select("page_id", "url", "size", "digest", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "refers_to"))


def archive_pages(pages: DataFrame, folder: str, min_bytes: int = 1000, date: str | None = None) -> DataFrame:
    """Write a record for each page to bundles in ``folder``, and return their index.

    ``pages`` has ``page_id, url, html``; other columns are left out. A null html
    is empty, and a page without url is its own address. Pages with equal html of
    at least ``min_bytes`` are revisits of the one with the largest id; rows that
    repeat its id are responses too. ``date`` (ISO, UTC) is when the pages were
    fetched, by default now. Without pages there are no bundles.

    The index has ``page_id, bundle, frame, at``. A task that runs again writes
    another bundle, so only bundles named in the index count.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = file_system(folder)
        files.create_dir(path, recursive=True)
        bundle = None
        for batch in batches:
            places = []
            for page_id, url, size, digest, payload, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if bundle is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    bundle = BundleWriter(files.open_output_stream(f"{path}/{name}", compression=None))
                places.append((page_id, name, *bundle.add(page_record(page_id, url, date, digest, size, payload, refers_to))))
                if bundle.written > BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            if places:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*places), (pa.int64(), pa.string(), pa.int32(), pa.int64()))],
                                                 names=["page_id", "bundle", "frame", "at"])
        if bundle:
            bundle.close()

    return write_and_reload(with_originals(pages, min_bytes).mapInArrow(write, INDEX), f"{folder.rstrip('/')}/index.parquet")


def read_archive(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that rows of an index name, in the columns of ``RECORDS``.

    Each frame with one of them is unpacked once. Revisits have no payload of
    their own. Without ``payloads`` that column is left out.
    """
    schema = RECORDS if payloads else RECORDS.rsplit(",", 1)[0]
    # The index is small beside the frames, so their number says how many tasks to use.
    n = index.groupBy("bundle").agg(F.countDistinct("frame").alias("n")).agg(F.sum("n")).first()[0] or 0
    tasks = index.sparkSession.sparkContext.defaultParallelism + n // FRAMES_PER_TASK
    frames = index.groupBy("bundle", "frame").agg(F.collect_list("at").alias("places")).repartition(tasks, "bundle", "frame").sortWithinPartitions("bundle", "frame")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = file_system(folder)
        names = pa.schema([(name, kind) for (name, kind) in zip([f.split()[0] for f in schema.split(", ")], (
            pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()))])
        opened, bundle = None, None
        for batch in batches:
            for name, frame, places in zip(*(column.to_pylist() for column in batch.columns)):
                if name != opened:
                    opened, bundle = name, BundleReader(files.open_input_file(f"{path}/{name}"))
                unpacked = bundle.frame(frame)
                records = [parse_record(unpacked, at)[: len(names)] for at in places]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*records), names)], schema=names)

    return frames.mapInArrow(read, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages as their archives have them: size, digest and kind of each record, and what it revisits."""
    folder = new_run_dir(spark, "page-archive")
    index = archive_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_archive(index, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
