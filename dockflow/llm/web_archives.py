"""Web pages in WARC archives, and a reader that gets past damaged places.

``write_archives`` writes one record per page. Of pages with equal content only
one carries it; the others revisit that one. ``read_archives`` reads records of
any WARC 1.x archive, each compressed by itself, a whole file compressed at once,
or not compressed. Where a record fails its checks, it goes on at the next place
that starts a valid one, and returns the bytes between as a gap.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.batches import map_batches
from dockflow.llm.sizes import small_or_shuffled

#: Bytes after which the next record goes to another archive.
ARCHIVE_BYTES = 32 << 20
#: Bytes of payload that the reader hands back at once.
BATCH_BYTES = 8 << 20

_MEMBER = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html",
    written_at: dt.datetime | None = None, archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write a record for every row of ``pages`` to archives in the new ``folder``.

    A record's id is ``urn:record:<id>``, a null id giving none after the colon.
    Null texts count as empty. Of equal texts, also empty ones, that with the
    greatest id is a ``response`` and the others a ``revisit`` that refers to it; a
    row that repeats the greatest id is a response too. White space and control
    characters in URLs are percent-encoded; a null URL is left out.
    """
    pages = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    originals = pages.groupBy("digest").agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = pages.join(small_or_shuffled(originals, "original-pages", 200_000), "digest", "left")
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original")).cast("string")
    rows = rows.select(F.coalesce(F.col("id").cast("string"), F.lit("")), "url", "payload", "digest", refers_to)
    date = (written_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0

        def archive() -> pa.RecordBatch:
            # The last member is empty and ends with a zero byte, which the text writer adds as line separator.
            return pa.RecordBatch.from_arrays([pa.array([b"".join([*members, _compress(b"")[:-1]])])], names=["archive"])

        for batch in batches:
            for row in zip(*batch.columns):
                members.append(_compress(_record_bytes(date, *(v.as_py() for v in row))))
                size += len(members[-1])
                if size >= archive_bytes:
                    yield archive()
                    members, size = [], 0
        if members:
            yield archive()

    # Text columns may hold any bytes; Spark writes them as they are.
    archives = map_batches(rows, run, "archive binary").select(F.col("archive").cast("string"))
    archives.write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(folder)


def _compress(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(data) + packer.flush()


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_bytes(date: str, record: str, url: str | None, payload: bytes, digest: bytes, refers_to: str | None) -> bytes:
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is None:
        block += payload
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:record:{_encode(record)}>"),
        ("WARC-Date", date), ("WARC-Target-URI", url and _encode(url)),
        ("WARC-Refers-To", None if refers_to is None else f"<urn:record:{_encode(refers_to)}>"),
        ("WARC-Profile", None if refers_to is None else _REVISIT),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(digest).decode()), ("WARC-Block-Digest", "sha1:" + _digest(block)),
        ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block))),
    ]
    head = "".join(f"{name}: {value}\r\n" for name, value in headers if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _encode(text: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


class Record(NamedTuple):
    headers: dict[str, str]  # by lower-case name
    block: bytes


class Damage(Exception):
    """A place in an archive that starts no valid record."""


def parse_record(data: bytes, at: int) -> tuple[Record, int]:
    """The record whose version line is at ``at``, and where it ends."""
    if not data.startswith(_VERSION, at):
        raise Damage("no version line")
    end = data.find(b"\r\n\r\n", at)
    lines = re.sub(rb"\r\n[ \t]+", b" ", data[at:end]).decode("utf-8", "replace").split("\r\n")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
    length = headers.get("content-length", "")
    if end < 0 or not all(":" in line for line in lines[1:]) or not re.fullmatch("[0-9]{1,15}", length):
        raise Damage("unreadable header")
    if not {"warc-type", "warc-record-id"} <= headers.keys():
        raise Damage("incomplete header")
    start, stop = end + 4, end + 4 + int(length)
    if data[stop : stop + 4] != b"\r\n\r\n":
        raise Damage("wrong length")
    record = Record(headers, bytes(data[start:stop]))
    for name, content in (("warc-block-digest", record.block), ("warc-payload-digest", payload(record))):
        algorithm, _, value = headers.get(name, "").partition(":")
        if algorithm.lower() == "sha1" and content is not None and value.upper() != _digest(content):
            raise Damage("wrong digest")
    return record, stop + 4


def payload(record: Record) -> bytes | None:
    """What the record's block holds after HTTP headers; null for a revisit."""
    if record.headers.get("warc-type") == "revisit":
        return None
    if record.headers.get("content-type", "").startswith("application/http"):
        return record.block.partition(b"\r\n\r\n")[2]
    return record.block


def _inflate(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """Content of the compressed member at ``at``, where it ends, and what is wrong with it."""
    unpacker, parts, view, step = zlib.decompressobj(31), [], memoryview(data), 1 << 16
    try:
        while not unpacker.eof and at < len(data):
            parts.append(unpacker.decompress(view[at : at + step]))
            at += step
    except zlib.error:
        return b"".join(parts), len(data), "damaged member"
    if not unpacker.eof:
        return b"".join(parts), len(data), "member cut off"
    return b"".join(parts), min(at, len(data)) - len(unpacker.unused_data), None


def _read(data: bytes, at: int) -> tuple[list[Record], int, str | None]:
    """Records at a place of an archive, where they end, and what is wrong there."""
    try:
        if not data.startswith(_MEMBER, at):
            record, end = parse_record(data, at)
            return [record], end, None
        content, end, wrong = _inflate(data, at)
        records, inner = [], 0
        while inner < len(content):
            record, inner = parse_record(content, inner)
            records.append(record)
        return records, end, wrong
    except Damage as damage:
        if not data.startswith(_MEMBER, at):
            return [], at, str(damage)
        return records, end, wrong or str(damage)


def salvage(data: bytes) -> Iterator[tuple[int, int, Record | str]]:
    """All valid records of an archive and the gaps between, as start, end and record or reason.

    The start and end of a record in a compressed member are the member's. A
    member that breaks off still gives the records before the break.
    """
    at, found = 0, None
    while at < len(data):
        records, end, wrong = found or _read(data, at)
        found = None
        for record in records:
            yield at, end, record
        if wrong:
            later = at
            while not found:
                places = [p for p in (data.find(_MEMBER, later + 1), data.find(_VERSION, later + 1)) if p >= 0]
                later = min(places, default=len(data))
                if later == len(data):
                    break
                there = _read(data, later)
                found = there if there[0] or not there[2] else None
            yield at, later, wrong
            end = later
        at = end


_COLUMNS = (
    "archive string, start long, length long, record_type string, record_id string, url string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary, gap string"
)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row for each record of the archives in ``folder``, and for each damaged place.

    ``gap`` says what was wrong with the ``length`` bytes from ``start``; it is null
    for records. ``payload_digest`` and ``payload_bytes`` are those of the whole
    content, also for revisits, whose ``payload`` is null. Without ``payloads`` it
    is always null. An archive is read by one task and fits its memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                rows, size = [], 0
                for start, end, found in salvage(content.as_py()):
                    rows.append((path.as_py(), start, end - start, *_fields(found, payloads)))
                    size += len(rows[-1][-2] or b"") + 1000
                    if size > BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
                yield _batch(rows)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(run, _COLUMNS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in _COLUMNS.split(", ")))
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], names=names)


def _fields(found: Record | str, payloads: bool) -> tuple:
    if isinstance(found, str):
        return (None,) * 7 + (found,)
    headers, content = found.headers, payload(found)
    if content is None:
        stated = re.search(rb"(?im)^content-length: *([0-9]+)", found.block)
        digest, size = headers.get("warc-payload-digest", "").rpartition(":")[2] or None, int(stated[1]) if stated else None
    else:
        digest, size = _digest(content), len(content)
    names = ("warc-type", "warc-record-id", "warc-target-uri", "warc-refers-to")
    values = [v and v.removeprefix("<").removesuffix(">") for v in map(headers.get, names)]
    return *values, digest, size, content if payloads else None, None
