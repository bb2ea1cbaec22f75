"""WARC archives of web pages and a two-level index that finds captures in them.

Executors write gzip-compressed records, one member each, into archive files
and report where each record lies.  Those lines are sorted by key, the URL
with its host reversed, and packed into compressed blocks; each index
file ends with its block directory, one entry per block.  A look-up picks
the index file by its first key, binary-searches its directory, reads
the one block by range, and then reads just the record from its archive.

Files are written under names of their own for each attempt, so a task that
runs again after a lost executor never touches a finished file.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import sys
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from academart.llm.common import cut_lineage, per_batch, ship_by_value

ARCHIVE_BYTES = 1 << 28
BLOCK_LINES = 1000
_PLACE = "key string, page long, archive string, offset long, size long"


class Index(NamedTuple):
    """``files`` has one row per index file: its path and first key; ``captures`` one per record."""

    files: DataFrame
    captures: DataFrame


def url_key(url: str | None) -> str:
    """A URL as a sort key: reversed host, then path and query, so that a site's pages stand together."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return (url or "").strip().lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){(parts.path or '/').lower()}{query}"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int, url: str | None, payload: bytes, first: int) -> bytes:
    """A WARC record: a response, or a revisit if another page (``first``) has the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if first == page else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first == page else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {quote(url or '', safe="%/:?#[]@!$&'()*+,;=")}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if first != page:
        lines += [f"WARC-Refers-To: <urn:page:{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """What a record says: page, url, type, refers_to, payload digest and length, and a response's payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    body = rest[: int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    refers = fields.get("WARC-Refers-To")
    return {
        "page": int(fields["WARC-Record-ID"][10:-1]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": int(refers[10:-1]) if refers else None,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def _write_archives(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, offset = None, "", 0
        for batch in batches:
            found = []
            for page, url, payload, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or offset >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    store, base = _open(folder)
                    store.create_dir(base, recursive=True)
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                data = gzip.compress(record(page, url, payload, first), 1, mtime=0)
                out.write(data)
                found.append((url_key(url), page, name, offset, len(data)))
                offset += len(data)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], names=["key", "page", "archive", "offset", "size"])
        if out is not None:
            out.close()

    return run


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record for each page under ``folder``; returns where each lies (key, page, archive, offset, size).

    Of pages with equal payloads that with the largest id holds it; the
    others are revisits of it.  A null page counts as empty; rows without an id
    are left out.
    """
    payload = F.coalesce(F.encode(F.col(html_col).cast("string"), "UTF-8"), F.lit(b""))
    rows = pages.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    firsts = rows.groupBy("digest").agg(F.max("page").alias("first"))
    return cut_lineage(rows.join(firsts, "digest").select("page", "url", "payload", "first").mapInArrow(_write_archives(folder), _PLACE))


def _write_index(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, directory, held, offset = None, "", [], [], 0

        def flush(lines):
            nonlocal offset
            block = zlib.compress("\n".join(json.dumps(x) for x in lines).encode())
            out.write(block)
            directory.append([lines[0][0], lines[0][1], offset, len(block)])
            offset += len(block)

        for batch in batches:
            held += zip(*(c.to_pylist() for c in batch.columns), strict=True)
            if held and out is None:
                store, base = _open(folder)
                store.create_dir(base, recursive=True)
                name = f"{uuid.uuid4().hex}.idx"
                out = store.open_output_stream(f"{base}/{name}", compression=None)
            while len(held) >= BLOCK_LINES:
                flush(held[:BLOCK_LINES])
                held = held[BLOCK_LINES:]
        if held:
            flush(held)
        if out is not None:
            tail = zlib.compress(json.dumps(directory).encode())
            out.write(tail + len(tail).to_bytes(8, "little"))
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([directory[0][0]]), pa.array([directory[0][1]]), pa.array([name])], names=["key", "page", "file"])

    return run


def build_index(captures: DataFrame, folder: str) -> Index:
    """Sort captures by key into index files of compressed blocks with a directory at their end."""
    ordered = captures.repartitionByRange("key", "page").sortWithinPartitions("key", "page")
    return Index(cut_lineage(ordered.mapInArrow(_write_index(folder), "key string, page long, file string")), captures)


class _IndexFile:
    """One index file opened for look-ups."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.file = store.open_input_file(path)
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(8, size - 8), "little")
        self.directory = json.loads(zlib.decompress(self.file.read_at(length, size - 8 - length)))
        self.starts = [(key, page) for key, page, _, _ in self.directory]
        self.at, self.lines = -1, {}

    def find(self, key: str, page: int) -> list | None:
        block = bisect.bisect_right(self.starts, (key, page)) - 1
        if block < 0:
            return None
        if block != self.at:
            _, _, offset, size = self.directory[block]
            lines = zlib.decompress(self.file.read_at(size, offset)).decode().split("\n")
            self.at, self.lines = block, {(x[0], x[1]): x for x in map(json.loads, lines)}
        return self.lines.get((key, page))


def look_up(wanted: DataFrame, index: Index, folder: str, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Read the records of the wanted (id, url) pairs; pairs that were never captured have no row.

    Columns: page, url, record_type, refers_to, payload_digest,
    payload_bytes, payload (null for revisits).
    """
    files = sorted(map(tuple, index.files.collect()))  # one row per index file
    starts = [(key, page) for key, page, _ in files]

    def route(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys = [url_key(u) for u in batch.column(1).to_pylist()]
        part = [max(0, bisect.bisect_right(starts, (k, p)) - 1) for k, p in zip(keys, batch.column(0).to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(keys, pa.string()), batch.column(0)], names=["part", "key", "page"])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        at, opened = -1, None
        for batch in batches:
            found = []
            for part, key, page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part != at:
                    at, opened = part, _IndexFile(store, f"{base}/{files[part][2]}")
                if line := opened.find(key, page):
                    found.append(line[2:])
            columns = list(zip(*found, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True)], names=["archive", "offset", "size"])

    names = ["page", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        at, opened = "", None
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = []
                for archive, offset, size in zip(*(c.to_pylist() for c in batch.slice(start, 1000).columns), strict=True):
                    if archive != at:
                        at, opened = archive, store.open_input_file(f"{base}/{archive}")
                    rows.append(parse_record(gzip.decompress(opened.read_at(size, offset))))
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds, strict=True)], names=names)

    wanted = wanted.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"))
    if not files:
        return wanted.sparkSession.createDataFrame([], _RECORD)
    routed = wanted.mapInArrow(per_batch(route), "part int, key string, page long")
    places = routed.repartitionByRange("part", "key", "page").sortWithinPartitions("part", "key", "page").mapInArrow(locate, "archive string, offset long, size long")
    return places.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset").mapInArrow(read, _RECORD)


_RECORD = "page long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"

ship_by_value(sys.modules[__name__])
