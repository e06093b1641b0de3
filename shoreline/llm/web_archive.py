"""Metadata and plain-text records derived from archived web responses (WARC).

Every response gives a ``metadata`` record about the capture and, when it holds text, a
``conversion`` record with its plain text. Both name the response they refer to and keep its
address, time, HTTP headers and payload digest. Identifiers follow from the response's own,
so a repeated run gives the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import zlib
from collections.abc import Iterator
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("target_uri", pa.string()), ("date", pa.string()),
    ("content_type", pa.string()), ("content_length", pa.int64()), ("block_digest", pa.string()), ("source_payload_digest", pa.string()),
    ("source_headers", pa.string()), ("block", pa.string()),
])
COLUMNS = ", ".join(f"{f.name} {'long' if f.name == 'content_length' else 'string'}" for f in SCHEMA)

COMMENT = re.compile(r"<!--.*?-->", re.DOTALL)
UNSEEN = re.compile(r"<(script|style|template|noscript)\b.*?</\1\s*>", re.DOTALL | re.IGNORECASE)
BREAK = re.compile(r"</?(?:p|div|li|h[1-6]|br|tr|td|th|article|section|ul|ol|table|title|nav|blockquote|pre)\b[^>]*>", re.IGNORECASE)
TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.IGNORECASE)


def digest(data: bytes) -> str:
    """A digest as web archives write it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def plain_text(page: str) -> str:
    """The visible text of a page, one line per block."""
    page = UNSEEN.sub(" ", COMMENT.sub("", page) if "<!--" in page else page)
    page = html.unescape(TAG.sub("", BREAK.sub("\n", page)))
    lines = (" ".join(line.split()) for line in page.split("\n"))
    return "\n".join(filter(None, lines))


def split_response(block: bytes) -> tuple[str, bytes]:
    """HTTP status and header lines, and the payload; without headers all is payload."""
    head, gap, payload = block.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"HTTP/"):
        return "", block
    return head.decode("latin-1"), payload


def _header(head: str, name: str) -> str:
    return next((v.strip() for k, _, v in (line.partition(":") for line in head.split("\r\n")[1:]) if k.strip().lower() == name), "")


def _unchunked(data: bytes) -> bytes:
    """The body without its chunk sizes; unchanged if it was stored without them."""
    parts, at = [], 0
    while size := CHUNK_SIZE.match(data, at):
        length = int(size[1], 16)
        parts.append(data[size.end() : size.end() + length])
        at = size.end() + length + 2
        if not length:
            break
    return b"".join(parts) if parts else data


def _inflated(data: bytes, window_bits: int) -> bytes:
    """All members of a zlib or gzip stream, as far as it is whole."""
    parts = []
    while data:
        stream = zlib.decompressobj(window_bits)
        try:
            for begin in range(0, len(data), 1024):
                parts.append(stream.decompress(data[begin : begin + 1024]))
        except zlib.error:
            break
        data = stream.unused_data
    return b"".join(parts)


def _decompressed(data: bytes, codec: str) -> bytes:
    parts = []
    try:
        with pa.CompressedInputStream(pa.BufferReader(data), codec) as stream:
            while part := stream.read(1024):
                parts.append(part)
    except OSError:
        pass
    return b"".join(parts)


def decoded_payload(head: str, payload: bytes) -> bytes:
    """The payload without the transfer and content encodings that its headers name.

    Archives often keep the headers of bodies that they store decoded, so a body that is not
    in the named encoding stays as it is. Encodings other than chunked, gzip, deflate, br and
    zstd are not undone.
    """
    names = f"{_header(head, 'content-encoding')},{_header(head, 'transfer-encoding')}".lower().split(",")
    for name in reversed([n.strip() for n in names]):
        if name == "chunked":
            payload = _unchunked(payload)
        elif name in ("gzip", "x-gzip", "deflate"):
            payload = _inflated(payload, 47) or (name == "deflate" and _inflated(payload, -15)) or payload
        elif name in ("br", "zstd"):
            payload = _decompressed(payload, {"br": "brotli"}.get(name, name)) or payload
    return payload


def derived_records(record_id: str, target_uri: str | None, date: str | None, block: bytes) -> Iterator[dict]:
    head, payload = split_response(block)
    kind = _header(head, "content-type") or "text/html"
    source = {"refers_to": record_id, "target_uri": target_uri, "date": date, "source_headers": head, "source_payload_digest": digest(payload)}
    status = head.split(" ")[1] if head.count(" ") else ""
    facts = f"via: {target_uri or ''}\r\nhttp-status: {status}\r\nmime-type: {kind.partition(';')[0].strip()}\r\npayload-length: {len(payload)}\r\n"
    blocks = [("metadata", "application/warc-fields", facts)]
    if kind.lower().startswith(("text/", "application/xhtml")):
        payload = decoded_payload(head, payload)
        charset = CHARSET.search(kind)
        try:
            text = payload.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:
            text = payload.decode("utf-8", "replace")
        blocks.append(("conversion", "text/plain; charset=utf-8", text if kind.lower().startswith("text/plain") else plain_text(text)))
    for record_type, content_type, text in blocks:
        data = text.encode("utf-8", "replace")
        own_id = f"urn:uuid:{uuid5(NAMESPACE_URL, f'{record_id} {record_type}')}"
        yield source | {
            "record_id": own_id, "record_type": record_type, "content_type": content_type, "content_length": len(data),
            "block_digest": digest(data), "block": data.decode(),
        }


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of all responses.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` and ``block`` (the HTTP response
    as bytes); other columns are not read. A response without an identifier cannot be
    referred to and gives no records; one without a block is an empty one.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 200):
                rows = batch.slice(begin, 200).to_pylist()
                found = [d for r in rows for d in derived_records(r["record_id"], r["target_uri"], r["date"], r["block"] or b"")]
                yield pa.RecordBatch.from_pylist(found, SCHEMA)

    columns = [F.col(c).cast("string").alias(c) for c in ("record_id", "target_uri", "date")]
    rows = responses.where("record_id is not null").select(*columns, F.col("block").cast("binary").alias("block"))
    return rows.mapInArrow(read, COLUMNS)


def serialised(record: dict) -> bytes:
    """One record in the archive format, as a gzip member of its own."""
    fields = {
        "WARC-Type": record["record_type"], "WARC-Record-ID": f"<{record['record_id']}>", "WARC-Refers-To": f"<{record['refers_to']}>",
        "WARC-Target-URI": record["target_uri"], "WARC-Date": record["date"], "WARC-Block-Digest": record["block_digest"],
        "WARC-Source-Payload-Digest": record["source_payload_digest"], "Content-Type": record["content_type"], "Content-Length": record["content_length"],
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n{record['block']}\r\n\r\n".encode(), 6, mtime=0)


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write one ``.warc.gz`` file per partition into a folder that all executors reach.

    Returns ``path`` and ``n_records``. Names are new for every attempt of a task, and only
    those of finished tasks are returned.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, count = f"derived-{uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for record in (r for batch in batches for r in batch.to_pylist()):
                out.write(serialised(record))
                count += 1
        yield pa.RecordBatch.from_pylist([{"path": f"{root}/{name}", "n_records": count}], pa.schema([("path", pa.string()), ("n_records", pa.int64())]))

    return records.select(*SCHEMA.names).mapInArrow(write, "path string, n_records long")
