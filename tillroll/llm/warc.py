"""Web archives: writing pages as WARC records and reading them back.

An archive is a sequence of gzip members, one record each. The reader goes
through an archive once, inflates it piece by piece, takes a record's extent
from its Content-Length and checks every payload against its SHA-256 digest;
it holds one record in memory, never an archive.

Payloads that repeat an earlier one are written as revisit records, which name
the record holding the payload. Null payloads are empty. An empty table makes
no archive. Archives are reached through the file system that their address
names, so the folder must be one that all executors share.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS = "record_id string, record_type string, url string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"
_NAMES = [part.split()[0] for part in RECORDS.split(", ")]
_CHUNK = 1 << 16


class CorruptArchive(ValueError):
    """An archive breaks off, isn't framed as it says or fails its digests."""


def mark_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Add ``refers_to`` to ``pages`` (``page_id``, ``url``, ``html``): of
    pages with an equal payload of ``least_bytes`` or more, all but the one
    with the smallest id refer to that one. Repeated rows stay as many, and
    each refers to what its own payload equals."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.when(F.octet_length("html") >= least_bytes, F.sha2("html", 256)))
    digests = pages.where("digest IS NOT NULL").select("page_id", "digest")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(first, "digest").where("page_id <> refers_to")
    revisits = revisits.select("page_id", "digest", "refers_to").distinct()
    return pages.join(revisits, ["page_id", "digest"], "left").drop("digest")


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member. The HTTP header gives the length of the
    full payload, which a revisit record leaves out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    address = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {address}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type: application/http;msgtype=response",
    ]
    if refers_to is not None:
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        payload = b""
    lines.append(f"Content-Length: {len(http) + len(payload)}")
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (as from ``mark_revisits``) as archives into ``folder``
    and return the ``path`` of each.

    Every attempt of a task writes a file of its own, and only those of
    attempts that succeeded are returned, so a repeated task never doubles
    records.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root)
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        written = 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
                    out.write(record(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py()))
                    written += 1
        if written:
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string").checkpoint()


def _members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream, each as its inflated pieces."""
    rest = stream.read(_CHUNK)

    def pieces() -> Iterator[bytes]:
        nonlocal rest
        inflate = zlib.decompressobj(wbits=31)
        while not inflate.eof:
            if not rest and not (rest := stream.read(_CHUNK)):
                raise CorruptArchive("the archive ends inside a record")
            try:
                yield inflate.decompress(rest, _CHUNK)
            except zlib.error as error:
                raise CorruptArchive(f"a record can't be inflated: {error}") from error
            rest = inflate.unused_data if inflate.eof else inflate.unconsumed_tail

    while rest or (rest := stream.read(_CHUNK)):
        yield pieces()


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_archive(stream: BinaryIO) -> Iterator[tuple]:
    """The records of one archive, in order, as tuples of ``RECORDS``.

    Raises ``CorruptArchive`` where a record is cut short, is longer or
    shorter than it says, or doesn't match its digest.
    """
    for pieces in _members(stream):
        data = bytearray()
        for piece in pieces:
            data += piece
        head, found, content = bytes(data).partition(b"\r\n\r\n")
        if not found or not head.startswith(b"WARC/"):
            raise CorruptArchive("a gzip member doesn't hold a record")
        header = _headers(head)
        length = int(header.get("content-length", -1))
        if content[length:] != b"\r\n\r\n" or length < 0:
            raise CorruptArchive(f"{header.get('warc-record-id')} isn't as long as it says")
        http, _, payload = content[:length].partition(b"\r\n\r\n")
        digest = header.get("warc-payload-digest", "").removeprefix("sha256:")
        revisit = header.get("warc-type") == "revisit"
        if not revisit and hashlib.sha256(payload).hexdigest() != digest:
            raise CorruptArchive(f"{header.get('warc-record-id')} doesn't match its digest")
        size = int(_headers(http).get("content-length", len(payload)))
        yield (
            header.get("warc-record-id"), header.get("warc-type"), header.get("warc-target-uri"), header.get("warc-refers-to"),
            size, digest, None if revisit else payload,
        )


def read_archives(paths: DataFrame) -> DataFrame:
    """The records (``RECORDS``) of all archives whose ``path`` is given; an
    archive is read by one task from start to end."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                system, place = fs.FileSystem.from_uri(path)
                with system.open_input_stream(place, compression=None) as stream:
                    rows, size = [], 0
                    for row in read_archive(stream):
                        rows.append(row)
                        size += len(row[-1] or b"") + 500
                        if size > 16_000_000:
                            yield _batch(rows)
                            rows, size = [], 0
                    yield _batch(rows)

    return paths.select("path").mapInArrow(read, RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], _NAMES)
