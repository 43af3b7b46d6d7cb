"""Web archives: pages written as WARC records, and a reader that salvages damaged files.

Pages with the same payload are stored once; the others become revisit records that name the stored
one. The reader checks each record's length, closing blank lines and digests. After a failed check it
searches for the next gzip member or version line that starts a sound record, goes on from there, and
reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_table
from tessera.session import checkpoint_root, run_timestamp

#: Smaller payloads are always stored.
MIN_REVISIT_BYTES = 1000
#: A file is closed once its packed records reach this size.
FILE_BYTES = 1 << 25
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP = b"\x1f\x8b\x08"
_CHUNK, _MEMBER_BYTES = 1 << 16, 1 << 23
_RECORD_ID = re.compile(r"<urn:page:(-?\d+)>")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")
_ALGORITHMS = frozenset(("md5", "sha1", "sha256", "sha384", "sha512"))


@dataclass
class Record:
    """A record, or a gap if ``problem`` is set; offsets are those of the (unpacked) file."""

    start: int
    end: int
    problem: str | None = None
    headers: dict[str, str] = field(default_factory=dict)
    http: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _digest_fails(stated: str | None, content: bytes) -> bool:
    """Whether a digest in hex or base32 is not that of the content; other forms are not checked."""
    name, _, value = (stated or "").partition(":")
    name, value = name.lower().replace("-", ""), value.rstrip("=")
    if name not in _ALGORITHMS:
        return False
    digest = hashlib.new(name, content).digest()
    in_hex, in_base32 = digest.hex(), base64.b32encode(digest).decode().rstrip("=")
    return len(value) == len(in_hex) and value.lower() != in_hex or len(value) == len(in_base32) and value.upper() != in_base32


def _joined_chunks(body: bytes) -> bytes:
    """The content of a body in chunked transfer coding."""
    parts, at = [], 0
    while (size := _CHUNK_SIZE.match(body, at)) and int(size[1], 16):
        parts.append(body[size.end() : size.end() + int(size[1], 16)])
        at = size.end() + int(size[1], 16) + 2
    return b"".join(parts)


def _payload_fails(record: Record) -> bool:
    """Some writers take the digest of a chunked payload as it was sent, others that of its content."""
    stated = record.headers.get("warc-payload-digest")
    if not _digest_fails(stated, record.payload):
        return False
    return record.http.get("transfer-encoding", "").lower() != "chunked" or _digest_fails(stated, _joined_chunks(record.payload))


def _record_at(content: bytes, start: int) -> Record:
    """The record that starts at a byte; ``problem`` says which check failed, ``end`` how far it reaches."""
    version = _VERSION.match(content, start)
    if not version:
        return Record(start, start, "no version line")
    head = content.find(b"\r\n\r\n", start)
    if head < 0:
        return Record(start, start, "unfinished header")
    if _VERSION.search(content, version.end(), head):
        return Record(start, start, "header runs into the next record")
    headers = _headers(content[version.end() : head])
    length = headers.get("content-length", "")
    if not length.isdecimal():
        return Record(start, start, "no content length")
    block_start, end = head + 4, head + 4 + int(length)
    if content[end : end + 4] != b"\r\n\r\n":
        return Record(start, start, "cut or wrong length")
    block, record = content[block_start:end], Record(start, end + 4, headers=headers)
    if _digest_fails(headers.get("warc-block-digest"), block):
        record.problem = "block digest differs"
        return record
    if headers.get("content-type", "").startswith("application/http"):
        http, _, record.payload = block.partition(b"\r\n\r\n")
        record.http = _headers(http)
    else:
        record.payload = block
    if headers.get("warc-type") != "revisit" and _payload_fails(record):
        record.problem = "payload digest differs"
    return record


def _plain_records(content: bytes) -> Iterator[Record]:
    at = 0
    while at < len(content):
        record = _record_at(content, at)
        if not record.problem:
            yield record
            at = record.end
            continue
        # a damaged record whose bounds still hold ends where the next one starts
        sound = record.end > at and (record.end == len(content) or _VERSION.match(content, record.end))
        next_start = record.end if sound else at
        while not sound:
            found = _VERSION.search(content, next_start + 1)
            next_start = found.start() if found else len(content)
            sound = not found or not _record_at(content, next_start).problem
        yield Record(at, next_start, record.problem)
        at = next_start


def _unpack_member(content: memoryview, start: int) -> tuple[bytes, int, str | None]:
    """Contents and end of the gzip member that starts at a byte, and what is wrong with it."""
    member, parts, at = zlib.decompressobj(31), [], start
    try:
        while not member.eof and at < len(content):
            parts.append(member.decompress(content[at : at + _CHUNK]))
            at = min(at + _CHUNK, len(content))
    except zlib.error:
        return b"", start, "damaged gzip member"
    return b"".join(parts), at - len(member.unused_data), None if member.eof else "cut gzip member"


def _opens_record(content: memoryview, start: int) -> bool:
    """Whether a gzip member that starts a record begins here."""
    try:
        return bool(_VERSION.match(zlib.decompressobj(31).decompress(content[start : start + 1024], 64)))
    except zlib.error:
        return False


def read_records(content: bytes) -> Iterator[Record]:
    """All sound records of a plain or member-wise gzipped archive, and the gaps between them."""
    if not content.startswith(_GZIP) and (_VERSION.search(content) or _GZIP not in content):
        yield from _plain_records(content)
        return
    at, view = 0, memoryview(content)
    while at < len(content):
        plain, end, problem = _unpack_member(view, at)
        if problem:
            end = content.find(_GZIP, at + 1)
            while end >= 0 and not _opens_record(view, end):
                end = content.find(_GZIP, end + 1)
            end = end if end >= 0 else len(content)
            yield Record(at, end, problem)
        else:
            while end < len(content) and not _opens_record(view, end):  # a very long record goes on
                more, next_end, problem = _unpack_member(view, end)
                if problem:
                    break
                plain, end = plain + more, next_end
            for record in _plain_records(plain):
                record.start, record.end = at, end
                yield record
        at = end


def _pack_member(record: bytes) -> bytes:
    """A record as gzip members, without the last byte, which is always zero.

    That byte belongs to the length of the last member, so a long record ends in a member of its own.
    """
    head = len(record) // _MEMBER_BYTES * _MEMBER_BYTES
    first = gzip.compress(record[:head], mtime=0) if head else b""
    return first + gzip.compress(record[head:], mtime=0)[:-1]


def _lines(*lines: Column | str) -> Column:
    """Header lines, each closed by CRLF; a null one is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(x) if isinstance(x, str) else x, F.lit("\r\n")), F.lit("")) for x in lines])


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value)


def write_pages(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES, file_bytes: int = FILE_BYTES) -> None:
    """Write one record per row of page_id, url and html, each packed on its own; ``path`` must not exist.

    Of equal payloads of at least ``min_revisit_bytes``, the one with the largest page_id is a
    response and the others revisit it. A null html is empty. Line breaks in an url are dropped. Rows
    with a null page_id are written without a number and read back with a null one. Of repeated rows
    with the largest page_id each is a response. No file exceeds ``file_bytes`` by more than its last record.
    """
    number = F.col("page_id").cast("long")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(
        number.alias("page"), F.regexp_replace(F.col("url").cast("string"), r"[\r\n]", "").alias("url"), html.alias("html"),
        F.octet_length(html).alias("bytes"), F.sha1(F.encode(html, "UTF-8")).alias("digest"),
    )
    stored = (
        rows.where((F.col("bytes") >= min_revisit_bytes) & F.col("page").isNotNull())
        .groupBy(F.col("digest").alias("same")).agg(F.max("page").alias("original"), F.count("*").alias("copies")).where("copies > 1")
    )
    revisit = F.col("original").isNotNull() & (F.col("bytes") >= min_revisit_bytes) & ~F.col("page").eqNullSafe(F.col("original"))
    urn = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.uuid()), F.lit(">"))
    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", _field("Content-Length", F.col("bytes")), "")
    block = F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("html")))
    record = F.concat(
        _lines(
            "WARC/1.1", _field("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
            _field("WARC-Record-ID", urn(F.col("page"))), f"WARC-Date: {run_timestamp().isoformat()}Z",
            _field("WARC-Target-URI", F.col("url")), _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
            _field("WARC-Block-Digest", F.concat(F.lit("sha1:"), F.sha1(F.encode("block", "UTF-8")))),
            F.when(F.col("revisit"), _field("WARC-Refers-To", urn(F.col("original")))),
            F.when(F.col("revisit"), f"WARC-Profile: {_IDENTICAL}"), "Content-Type: application/http; msgtype=response",
            _field("Content-Length", F.octet_length("block")), "",
        ),
        F.col("block"),
    )
    records = rows.join(stored, F.col("digest") == F.col("same"), "left").withColumn("revisit", revisit).withColumn("block", block)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per file: its records, each packed on its own."""
        held = bytearray()
        whole = lambda: pa.RecordBatch.from_arrays([pa.array([bytes(held)], pa.binary())], ["archive"])
        for batch in batches:
            for record in batch.column(0):
                if len(held) >= file_bytes:
                    yield whole()
                    held.clear()
                held += (b"\0" if held else b"") + _pack_member(record.as_py().encode() + b"\r\n\r\n")  # the zero ends the record before
        if held:
            yield whole()

    # a binary value cast to string keeps its bytes; the writer's line separator is an archive's last byte
    archives = records.select(record.alias("record")).mapInArrow(pack, "archive binary").select(F.col("archive").cast("string"))
    archives.write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path)


def _page(name: str | None) -> int | None:
    found = _RECORD_ID.fullmatch(name or "")
    return int(found[1]) if found else None


_ROW = pa.schema([
    ("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("problem", pa.string()), ("record_type", pa.string()),
    ("page_id", pa.int64()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("payload", pa.binary()),
])


def read_pages(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record and per gap (``problem`` set) of all archives in a folder.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, for a revisit that of the page it
    refers to. ``payload`` is null without ``payloads``. Each file is read whole by one task, so files from
    elsewhere must stay below 2 GB, Spark's limit for one value.
    """

    def row(file: str, record: Record) -> tuple:
        if record.problem:
            return file, record.start, record.end, record.problem, *[None] * 7
        kind, size = record.headers.get("warc-type"), len(record.payload)
        digest = record.headers.get("warc-payload-digest", "").removeprefix("sha1:")
        if kind == "revisit":
            size = int(record.http.get("content-length", 0))
        else:
            digest = hashlib.sha1(record.payload).hexdigest()
        pages = (_page(record.headers.get(name)) for name in ("warc-record-id", "warc-refers-to"))
        return file, record.start, record.end, None, kind, *pages, record.headers.get("warc-target-uri"), size, digest, record.payload if payloads else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held = []
                for record in read_records(content.as_py()):
                    held.append(row(file, record))
                    if len(held) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), _ROW)], schema=_ROW)
                        held = []
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), _ROW)], schema=_ROW)

    schema = (
        "file string, start long, end long, problem string, record_type string, page_id long, refers_to long, "
        "url string, payload_bytes long, payload_digest string, payload binary"
    )
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and return every record as read back."""
    path = posixpath.join(checkpoint_root(spark), "warc", uuid.uuid4().hex)
    write_pages(read_table(spark, data_dir, "pages"), path)
    return read_pages(spark, path, payloads=False).where("problem is null").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
