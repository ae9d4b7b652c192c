"""Writes web pages as WARC archives and reads archives back, damaged ones included.

Every record is a gzip member of its own.  The reader checks each member, its record's
length and its payload's digest.  After a failed check it searches for the next member or
version line that holds up, goes on from there, and reports the bytes in between.  Inside a
member it searches the decompressed bytes, also those of a member that breaks off.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from archivepulse.llm.common import ready, table
from archivepulse.session import fresh_location

#: An archive file is closed once it holds this much.
FILE_BYTES = 8 << 20
#: Kinds of payload digest that the reader checks.
DIGESTS = ("md5", "sha1", "sha256", "sha384", "sha512")
_MAGIC, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS = "record_type string, record_id string, url string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _stated(said: str) -> tuple[str, str]:
    """Kind and value of a digest as a header states it; a bare value is a SHA-1."""
    kind, _, value = said.rpartition(":")
    kind = kind.lower().replace("-", "") or "sha1"
    if kind == "sha1" and re.fullmatch(r"[0-9a-fA-F]{40}", value):
        value = base64.b32encode(bytes.fromhex(value)).decode()
    return kind, value


def _fits(said: str, payload: bytes) -> bool:
    """Whether a payload has the stated digest, in hex, base32 or base64.

    True for kinds of digest other than those in ``DIGESTS``, which cannot be checked.
    """
    kind, value = _stated(said)
    if kind not in DIGESTS:
        return True
    own, value = hashlib.new(kind, payload).digest(), value.rstrip("=")
    either_case = (own.hex(), base64.b32encode(own).decode().rstrip("=").lower())
    exact = (x(own).decode().rstrip("=") for x in (base64.b64encode, base64.urlsafe_b64encode))
    return value.lower() in either_case or value in exact


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit that names the record which holds it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    again = refers_to is not None
    body = http if again else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if again else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        *([] if url is None else [f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', lambda m: f'%{ord(m[0]):02X}', url)}"]),
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        *([f"WARC-Profile: {_SAME_PAYLOAD}", f"WARC-Refers-To: <urn:page:{refers_to}>"] if again else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + body + b"\r\n\r\n"


def _members(date: str, most: int) -> Callable:
    """Archive files, each as one row without its last byte."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []

        def file() -> pa.RecordBatch:
            # The text writer ends each row with a separator, which cannot be empty.  An empty
            # member ends in a zero byte, so that byte is left for the writer to add.
            whole = b"".join(held) + gzip.compress(b"", mtime=0)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([whole[:-1]], pa.binary())], ["body"])

        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                payload = (row["html"] or "").encode("utf-8", "replace")
                whole = record(row["page_id"], row["url"], payload, row["refers_to"], date)
                held.append(gzip.compress(whole, 6, mtime=0))
                size += len(held[-1])
                if size >= most:
                    yield file()
                    size = 0
        if held:
            yield file()

    return run


def write_archives(pages: DataFrame, path: str, least: int = 0, date: str | None = None, most: int = FILE_BYTES) -> None:
    """Writes one record per row of ``pages`` (page_id, url, html) to archive files below ``path``.

    Of equal payloads of at least ``least`` bytes the one with the smallest page_id is
    written in full; the others refer to it.  A null html is an empty page.  Rows that
    repeat the smallest page_id are all written in full; a null page_id is never referred
    to, and is written in full where no other page holds its payload.
    """
    ready(pages.sparkSession)
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"))
    keys = rows.select("page_id", F.sha1(F.col("html").cast("binary")).alias("sha1"), F.octet_length("html").alias("n"))
    keys = keys.where(F.col("n") >= least)
    shared = keys.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("of")).where("of > 1")
    again = (
        keys.join(shared.select("sha1", "refers_to").checkpoint(), "sha1")
        .where("not page_id <=> refers_to")
        .select(F.col("page_id").alias("again"), "sha1", "refers_to")
        .distinct()
    )
    # The payload joins the key for rows that repeat a page_id with another text.
    full = rows.withColumn("own", F.sha1(F.col("html").cast("binary")))
    full = full.join(again, F.expr("page_id <=> again and own = sha1"), "left")
    members = full.select("page_id", "url", "html", "refers_to").mapInArrow(_members(date, most), "body binary")
    (
        members.select(F.col("body").cast("string"))
        .write.option("lineSep", "\0")
        .option("maxRecordsPerFile", 1)
        .text(path)
    )


@dataclass
class Found:
    """A record, or a stretch of bytes that none could be read from."""

    first: int
    last: int
    fields: dict | None = None
    problem: str | None = None


def _parse(data: bytes, at: int) -> tuple[dict, int]:
    """The record at ``at`` and where it ends; ValueError says which check failed."""
    if not data.startswith(_VERSION, at):
        raise ValueError("no version line")
    middle = data.find(b"\r\n\r\n", at)
    if middle < 0:
        raise ValueError("header without end")
    lines = data[at:middle].decode("utf-8", "replace").split("\r\n")[1:]
    head = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    length = head.get("content-length", "")
    if not length.isdecimal():
        raise ValueError("no length")
    end = middle + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    http, payload = b"", data[middle + 4 : end]
    content = head.get("content-type", "").lower()
    if content.startswith("application/http") or not content and payload.startswith(b"HTTP/"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    kind, said = head.get("warc-type", ""), head.get("warc-payload-digest", "")
    if kind == "response" and said and not _fits(said, payload):
        raise ValueError("wrong digest")
    sha1 = _stated(said)[1] if kind == "revisit" and _stated(said)[0] == "sha1" else None
    size = re.search(rb"(?i)\ncontent-length:\s*(\d+)", http)
    fields = {
        "record_type": kind,
        "record_id": head.get("warc-record-id", "").strip("<>"),
        "url": head.get("warc-target-uri"),
        "refers_to": head.get("warc-refers-to", "").strip("<>") or None,
        "payload_bytes": int(size[1]) if size and kind == "revisit" else len(payload),
        "payload_digest": sha1 or (said if kind == "revisit" and said else digest(payload)),
        "payload": payload,
    }
    return fields, end + 4


def _member(data: bytes, at: int) -> tuple[bytes, int | None, str | None]:
    """The content of the gzip member at ``at`` and where it ends.

    Of a broken or cut member, what it gives before its error, no end, and the problem.
    """
    reader, out, next_at, step = zlib.decompressobj(31), [], at, 1 << 16
    while not reader.eof:
        if next_at >= len(data):
            return b"".join(out), None, "member without end"
        before = reader.copy() if step > 1 else None
        try:
            out.append(reader.decompress(data[next_at : next_at + step]))
        except zlib.error:
            if before is None:
                return b"".join(out), None, "broken member"
            # An error takes the whole step's output with it, so that step is read again by bytes.
            reader, step = before, 1
            continue
        next_at += step
    return b"".join(out), min(next_at, len(data)) - len(reader.unused_data), None


def _records_in(content: bytes) -> tuple[list[dict], str | None]:
    """All readable records of a member's content, and the first problem between them."""
    found, at, problem = [], 0, None
    while 0 <= at < len(content):
        try:
            fields, at = _parse(content, at)
            found.append(fields)
        except ValueError as error:
            problem = problem or str(error)
            at = content.find(_VERSION, at + 1)
    return found, problem


_MARKS = re.compile(re.escape(_MAGIC) + b"|" + re.escape(_VERSION))


def _records_at(data: bytes, at: int) -> tuple[list[dict], int, str | None]:
    """The records of the member or plain record at ``at``, where to go on, and the first problem."""
    records, end, problem = [], None, None
    if data.startswith(_MAGIC, at):
        content, end, broken = _member(data, at)
        records, problem = _records_in(content)
        problem = broken or problem
    else:
        try:
            fields, end = _parse(data, at)
            records = [fields]
        except ValueError as error:
            problem = str(error)
    if end is None:
        mark = _MARKS.search(data, at + 1)
        end = mark.start() if mark else len(data)
    return records, end, problem


def salvage(data: bytes) -> Iterator[Found]:
    """Every readable record of an archive in order, and every gap between them.

    A member that gives only some of its records counts as a gap too.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        records, end, fault = _records_at(data, at)
        if fault and gap is None:
            gap, problem = at, fault
        elif not fault and gap is not None:
            yield Found(gap, at, problem=problem)
            gap = None
        for fields in records:
            yield Found(at, end, fields)
        at = end
    if gap is not None:
        yield Found(gap, len(data), problem=problem)


def _read(payloads: bool) -> Callable:
    names = [x.split()[0] for x in _FIELDS.split(", ")]
    kinds = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]
    schema = pa.schema(
        [("file", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("problem", pa.string()), *zip(names, kinds, strict=True)]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                path = batch.column("path")[k].as_py()
                rows, size = [], 0
                for found in salvage(batch.column("content")[k].as_py()):
                    row = {"file": path, "first": found.first, "last": found.last, "problem": found.problem}
                    row |= found.fields or {}
                    size += len(row.get("payload") or b"")
                    rows.append(row if payloads else row | {"payload": None})
                    if size > FILE_BYTES or len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archive files below ``path``, compressed or plain.

    Columns: file, first and last byte, problem, record_type, record_id, url, refers_to,
    payload_bytes, payload_digest and payload.  A row with a ``problem`` is a quarantined
    gap: those bytes gave no record, or not all that their compressed members hold, and the
    first failed check says why.  The payload of a record that is not HTTP is its whole block.
    payload_digest is the SHA-1; a revisit has the digest that it states, with its kind if that
    is another.
    """
    files = ready(spark).read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        _read(payloads), f"file string, first long, last long, problem string, {_FIELDS}"
    )


def _page_number(name: str) -> Column:
    """The page_id in a record's name; null if it has none."""
    return F.nullif(F.replace(name, F.lit("urn:page:")), F.lit("")).cast("long")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives the pages table and lists its records as read back."""
    pages = table(spark, root, "pages")
    where = fresh_location(spark, "warc")
    write_archives(pages, where)
    return (
        read_archives(spark, where, payloads=False)
        .where("problem is null")
        .select(
            _page_number("record_id").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            _page_number("refers_to").alias("refers_to"),
        )
    )
