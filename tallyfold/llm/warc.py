"""Writing web pages to WARC archives, and reading archives in parallel byte ranges.

An archive is a sequence of gzip members, one record each. The reader needs no
index: each task takes a byte range, looks for the bytes that start a gzip
member, and accepts a place if a WARC header can be decompressed from there.
A task owns the records that start in its range and reads past the range's end
to finish the last one, so a large archive is shared by many tasks.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.words import text_bytes
from tallyfold.plans.workspace import fresh_path, stored
from tallyfold.sources.tables import read_table

MEMBER_START = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Archives are closed once they reach this size.
ARCHIVE_BYTES = 256 * 2**20
# Bytes of an archive that one reading task owns, and reads at once.
RANGE_BYTES = 8 * 2**20
READ_BYTES = 2**20
# Decompressed bytes in which a record's first line must show.
PROBE_BYTES = 64


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, the usual digest of WARC records."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path; Hadoop's names for S3 mean the same stores here."""
    path = re.sub(r"^s3[an]://", "s3://", path)
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _header_value(value: object) -> str:
    """Text for a header line, without line ends."""
    return re.sub(r"[\r\n]+", " ", str(value))


def record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One gzip member with a response record, or a revisit record if it refers to another one.

    A revisit holds the HTTP headers only; their Content-Length is that of the
    payload it leaves out.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{_header_value(record_id)}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    if url is not None:
        fields.insert(2, ("WARC-Target-URI", _header_value(url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{_header_value(refers_to)}>"), ("WARC-Profile", SAME_PAYLOAD)]
    head = VERSION + "".join(f"{k}: {v}\r\n" for k, v in fields).encode("utf-8", "surrogateescape")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


class _Archives:
    """Writes a task's records to archives in one folder, each closed at a size."""

    def __init__(self, folder: str) -> None:
        self.store, self.folder = _open_store(folder)
        self.store.create_dir(self.folder, recursive=True)
        context = TaskContext.get()
        self.name = f"{context.partitionId():06d}-{context.taskAttemptId()}"
        self.count, self.size, self.stream = 0, 0, None

    def write(self, member: bytes) -> Iterator[tuple[str, int]]:
        if self.stream is None:
            self.path = posixpath.join(self.folder, f"{self.name}-{self.count:05d}.warc.gz")
            self.stream, self.size, self.count = self.store.open_output_stream(self.path, compression=None), 0, self.count + 1
        self.stream.write(member)
        self.size += len(member)
        if self.size >= ARCHIVE_BYTES:
            yield from self.close()

    def close(self) -> Iterator[tuple[str, int]]:
        if self.stream is not None:
            self.stream.close()
            self.stream = None
            yield posixpath.basename(self.path), self.size


def write_archives(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0
) -> DataFrame:
    """Write a record for each page to archives in ``folder``; returns their ``path`` and ``bytes``.

    ``folder`` must be one that all executors reach. Of the pages with equal
    payloads of at least ``least_bytes`` bytes, that with the smallest id is a
    response and the others are revisits that refer to it. A null ``html`` is
    an empty payload. Only the archives in the returned list are complete: a
    task that is run again writes new ones, and readers ignore the rest.
    """
    kept = pages.select(F.col(page_id).alias("page"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    kept = kept.withColumn("digest", F.sha1("html"))
    shared = kept.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(
        F.min("page").alias("first"), F.count("*").alias("pages")
    )
    shared = shared.where("pages > 1").select("digest", "first")
    pairs = kept.select("page", "digest").join(shared, "digest").where("page != first").select("page", "first")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives, done = _Archives(folder), []
        for batch in batches:
            pages, urls, firsts = (batch.column(i).to_pylist() for i in (0, 1, 3))
            for page, address, first, payload in zip(pages, urls, firsts, text_bytes(batch.column(2))):
                refers_to = None if first is None else f"urn:page:{first}"
                done += archives.write(
                    record(f"urn:page:{page}", address, payload, payload_digest(payload), refers_to, date)
                )
        done += archives.close()
        yield pa.RecordBatch.from_pylist(
            [{"path": posixpath.join(folder, name), "bytes": size} for name, size in done],
            pa.schema([("path", pa.string()), ("bytes", pa.int64())]),
        )

    rows = kept.join(pairs, "page", "left").select("page", "url", "html", "first")
    return stored(rows.mapInArrow(write, "path string, bytes bigint"), "archives")


class _Reader:
    """Reads an archive forward from any place, keeping only what is still needed."""

    def __init__(self, file: pa.NativeFile, start: int, size: int) -> None:
        self.file, self.base, self.size, self.held = file, start, size, b""

    def more(self) -> bool:
        """Read on; False at the end of the archive."""
        at = self.base + len(self.held)
        if at >= self.size:
            return False
        self.file.seek(at)
        self.held += self.file.read(min(READ_BYTES, self.size - at))
        return True

    def skip_to(self, place: int) -> None:
        self.held, self.base = self.held[place - self.base :], place


def _starts_record(reader: _Reader, place: int) -> bool:
    """Whether a WARC header can be decompressed from ``place``."""
    unpacker, out, at = zlib.decompressobj(31), b"", place - reader.base
    try:
        while len(out) < len(VERSION) and not unpacker.eof:
            if at >= len(reader.held) and not reader.more():
                break
            chunk = reader.held[at : at + 4096]
            at += len(chunk)
            out += unpacker.decompress(chunk, PROBE_BYTES)
    except zlib.error:
        return False
    return out.startswith(b"WARC/")


def _member(reader: _Reader, place: int) -> tuple[bytes, int]:
    """The decompressed member that starts at ``place``, and where it ends."""
    unpacker, out, at = zlib.decompressobj(31), [], place - reader.base
    while not unpacker.eof:
        if at >= len(reader.held) and not reader.more():
            raise ValueError(f"the archive ends within the record at byte {place}")
        chunk = reader.held[at : at + READ_BYTES]
        out.append(unpacker.decompress(chunk))
        at += len(chunk)
    return b"".join(out), reader.base + at - len(unpacker.unused_data)


def read_range(file: pa.NativeFile, size: int, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Place and content of each record that starts in ``start`` to ``end`` (exclusive)."""
    reader, place = _Reader(file, start, size), start
    while place < end:
        found = reader.held.find(MEMBER_START, place - reader.base)
        if found < 0:
            reader.skip_to(max(place, reader.base + len(reader.held) - len(MEMBER_START) + 1))
            place = reader.base
            if place >= end or not reader.more():
                return
            continue
        place = reader.base + found
        if place >= end:
            return
        if _starts_record(reader, place):
            content, after = _member(reader, place)
            yield place, content
            place = after
        else:
            place += 1
        if place - reader.base > READ_BYTES:
            reader.skip_to(place)


def parse_record(content: bytes) -> dict:
    """Headers of a record by lower-case name, and its block; the HTTP part is split if there is one."""
    head, _, rest = content.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    block = rest[: int(headers.get("content-length", len(rest)))]
    http: dict = {}
    if headers.get("content-type", "").startswith("application/http"):
        top, _, block = block.partition(b"\r\n\r\n")
        http = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in top.decode("latin-1").split("\r\n")[1:])}
    return {"headers": headers, "http": http, "payload": block}


RECORD_SCHEMA = (
    "path string, place bigint, record_id string, record_type string, url string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives ``path, bytes``, one row each, read in ranges of ``range_bytes``.

    ``payload`` is null for revisits, whose ``payload_digest`` and
    ``payload_bytes`` are those of the payload they refer to. A response whose
    payload doesn't match its digest fails the job. Bytes between records are skipped.
    """
    ranges = archives.select("path", "bytes", F.explode(F.expr(f"sequence(0, greatest(bytes - 1, 0), {range_bytes})")).alias("start"))
    tasks = ranges.repartition(max(1, ranges.count()), "path", "start")

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, size, start in frame.itertuples(index=False):
                store, name = _open_store(path)
                with store.open_input_file(name) as file:
                    held, held_bytes = [], 0
                    for place, content in read_range(file, size, start, min(start + range_bytes, size)):
                        held.append(_record_row(path, place, parse_record(content)))
                        held_bytes += len(content)
                        if held_bytes > 2**24:
                            yield pd.DataFrame(held, columns=[f.split()[0] for f in RECORD_SCHEMA.split(", ")])
                            held, held_bytes = [], 0
                    if held:
                        yield pd.DataFrame(held, columns=[f.split()[0] for f in RECORD_SCHEMA.split(", ")])

    return tasks.mapInPandas(read, RECORD_SCHEMA)


def _record_row(path: str, place: int, parsed: dict) -> tuple:
    headers, payload = parsed["headers"], parsed["payload"]
    kind, digest = headers.get("warc-type"), headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    length = int(parsed["http"].get("content-length", len(payload)))
    if kind == "revisit":
        payload = None
    elif digest and payload_digest(payload) != digest:
        raise ValueError(f"the record at byte {place} of {path} doesn't match its digest")
    else:
        length = len(payload)
    ids = [headers[k].strip("<>") if k in headers else None for k in ("warc-record-id", "warc-refers-to")]
    return path, place, ids[0], kind, headers.get("warc-target-uri"), ids[1], digest, length, payload


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives, read these back, and describe each page's record."""

    def number(urn: str) -> Column:
        return F.regexp_extract(urn, r"^urn:page:(-?\d+)$", 1).cast("bigint")

    archives = write_archives(read_table(spark, tables_dir, "pages"), fresh_path(spark, "warc"))
    return read_archives(archives).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"),
    )
