"""Derived WARC records: metadata and plain text of archived web pages.

Each response record gives two records that refer to it: a ``metadata`` record
with what its headers say, and a ``conversion`` record with the page's text.
Both keep the response's target and date, name it in ``WARC-Refers-To``, and
carry digests of their own block and of the response's payload.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DROPPED = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
_LINE_ENDS = re.compile(
    r"</?(?:p|div|br|hr|li|ul|ol|dl|dt|dd|tr|table|h[1-6]|title|article|section|header|footer|nav|main|aside|pre|blockquote|form)\b[^>]*(?:>|\Z)",
    re.I,
)
_TAG = re.compile(r"<[a-z/!?][^>]*(?:>|\Z)", re.I)
_BLANKS = re.compile(r"[^\S\n]+")
_TITLE = re.compile(r"<title\b[^>]*(?:>|\Z)", re.I)
_TITLE_END = re.compile("</title", re.I)
_CHUNK = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


@dataclass(frozen=True)
class Record:
    """A WARC record: its headers by lower-case name, and its block."""

    headers: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in self.headers.items()), "", ""]
        return "\r\n".join(lines).encode("utf-8") + self.block + b"\r\n\r\n"


def _headers(lines: list[bytes]) -> dict[str, str]:
    """Header fields; a line that begins with white space continues the one before."""
    found: dict[str, str] = {}
    name = ""
    for line in lines:
        text = line.decode("utf-8", "replace")
        if text[:1] in (" ", "\t") and name:
            found[name] += " " + text.strip()
        elif ":" in text:
            name, value = text.split(":", 1)
            name = name.strip().lower()
            found[name] = f"{found[name]}, {value.strip()}" if name in found else value.strip()
    return found


def _head_and_rest(data: bytes) -> tuple[list[bytes], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    return head.split(b"\r\n"), rest


def parse(data: bytes | None) -> Record | None:
    """The record in ``data``, or None if it is not one."""
    lines, rest = _head_and_rest(data or b"")
    if not lines[0].startswith(b"WARC/"):
        return None
    headers = _headers(lines[1:])
    length = headers.get("content-length", "")
    return Record(headers, rest[: int(length)] if length.isdecimal() else rest)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode("ascii")


def plain_text(page: str) -> str:
    """The visible text of an HTML page, a line for each block, without empty lines."""
    page = _TAG.sub("", _LINE_ENDS.sub("\n", _DROPPED.sub(" ", page.replace("\n", " "))))
    lines = (_BLANKS.sub(" ", line).strip() for line in html.unescape(page).split("\n"))
    return "\n".join(filter(None, lines))


def _title(page: str) -> str:
    """The text of the first title element, if it ends."""
    start = _TITLE.search(page)
    end = start and _TITLE_END.search(page, start.end())
    return plain_text(page[start.end() : end.start()]) if end else ""


def _unchunked(data: bytes) -> bytes:
    """The chunks of ``data`` joined; what is not a chunk, as in payloads stored without chunking, stays as it is."""
    parts, at = [], 0
    while head := _CHUNK.match(data, at):
        size, start = int(head[1], 16), head.end()
        if size == 0:
            return b"".join(parts)
        if data[start + size : start + size + 2] not in (b"\r\n", b"\r", b""):
            break
        parts.append(data[start : start + size])
        at = start + size + 2
    return b"".join(parts) + data[at:]


def _inflated(data: bytes, bare: bool) -> bytes:
    """``data`` without gzip or deflate compression; data that is not compressed stays as it is.

    With ``bare``, it can also be a deflate stream without the header that it should have.
    """
    for window in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS)[: 1 + bare]:
        parts, rest = [], data
        try:
            while rest:
                stream = zlib.decompressobj(window)
                parts.append(stream.decompress(rest) + stream.flush())
                rest = stream.unused_data
        except zlib.error:
            # Bytes after a whole stream are padding.
            if not parts:
                continue
        return b"".join(parts)
    return data


def _unzstd(data: bytes) -> bytes:
    """``data`` without zstd compression; data that is not compressed stays as it is."""
    try:
        with zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True) as stream:
            return stream.read()
    except zstandard.ZstdError:
        return data


def _is_text(data: bytes) -> bool:
    try:
        return "\0" not in data.decode("utf-8")
    except UnicodeDecodeError:
        return False


def _content(payload: bytes, fields: dict[str, str]) -> bytes | None:
    """The payload without the encodings that its HTTP headers name, or None if one of them can't be undone.

    Archives often store decoded payloads under their old headers, so a payload
    that is text already is taken as it is.
    """
    if "chunked" in fields.get("transfer-encoding", "").lower():
        payload = _unchunked(payload)
    codings = f"{fields.get('content-encoding', '')},{fields.get('transfer-encoding', '')}".lower().split(",")
    for coding in map(str.strip, codings):
        if coding in ("gzip", "x-gzip", "deflate"):
            payload = _inflated(payload, bare=coding == "deflate")
        elif coding == "zstd":
            payload = _unzstd(payload)
        elif coding not in ("", "identity", "chunked") and not _is_text(payload):
            return None
    return payload


def _decoded(payload: bytes, content_type: str) -> tuple[str, str]:
    """The payload as text, and its encoding: that of the header, else of the page itself, else UTF-8."""
    named = _CHARSET.search(content_type) or _CHARSET.search(payload[:1024].decode("latin-1"))
    name = named[1].lower() if named else "utf-8"
    try:
        return payload.decode(name, "replace"), name
    except LookupError:
        return payload.decode("utf-8", "replace"), "utf-8"


def derive(response: Record) -> list[Record]:
    """The metadata and conversion records of a response; none for records of other types.

    A payload in an encoding that can't be undone has no conversion record.
    """
    source = response.headers
    if source.get("warc-type", "").lower() != "response":
        return []
    lines, payload = _head_and_rest(response.block)
    fields = _headers(lines[1:])
    kind = fields.get("content-type", "")
    content = _content(payload, fields)
    page, charset = _decoded(content, kind) if content is not None else ("", "")
    is_html = "html" in kind.lower() or (not kind and "<html" in page[:1024].lower())
    known = {
        "http-status": (lines[0].split(b" ") + [b""])[1].decode("latin-1"),
        "charset": charset,
        "title": _title(page) if is_html else "",
        **{f"http-{k}": v for k, v in fields.items()},
    }
    metadata = "".join(f"{k}: {v}\r\n" for k, v in known.items() if v).encode("utf-8")
    text = (plain_text(page) if is_html else page).encode("utf-8", "replace")
    payload_digest = source.get("warc-payload-digest") or digest(payload)
    made = [_derived(source, "metadata", "application/warc-fields", metadata, payload_digest)]
    if content is not None:
        made.append(_derived(source, "conversion", "text/plain; charset=utf-8", text, payload_digest))
    return made


def _derived(source: dict[str, str], kind: str, content_type: str, block: bytes, payload_digest: str) -> Record:
    refers_to = source.get("warc-record-id", "")
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{refers_to} {source.get('warc-target-uri', '')} {kind}")
    headers = {
        "WARC-Type": kind,
        # Named after its source, so that a repeated run gives the same record.
        "WARC-Record-ID": f"<urn:uuid:{name}>",
        "WARC-Refers-To": refers_to,
        "WARC-Refers-To-Target-URI": source.get("warc-target-uri", ""),
        "WARC-Target-URI": source.get("warc-target-uri", ""),
        "WARC-Date": source.get("warc-date", ""),
        "WARC-Source-Payload-Digest": payload_digest,
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }
    return Record({k: v for k, v in headers.items() if v}, block)


_ADDED = {
    "warc_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "target_uri": "WARC-Target-URI",
    "source_digest": "WARC-Source-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
}


def derivatives(responses: DataFrame, record: str = "record") -> DataFrame:
    """The rows that :func:`derive` makes of each record in the binary column ``record``, which then holds the new one.

    Adds the record's type, id, source id, target, digests and its ``block``;
    existing columns of these names are replaced, the others are repeated. Rows
    whose record is null, malformed or of another type have no derivatives.
    """
    others = [c for c in responses.columns if c not in (record, "record", "block", *_ADDED)]
    frame = responses.select(*(F.col(f"`{c}`") for c in others), F.col(record).alias("record"))
    added = [T.StructField(name, T.StringType()) for name in _ADDED] + [T.StructField("block", T.BinaryType())]
    schema = T.StructType([*frame.schema.fields, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Some at a time: a derived record can be as long as its source.
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows, made = [], []
                for k, data in enumerate(part.column(len(others)).to_pylist()):
                    source = parse(data)
                    for r in derive(source) if source else ():
                        rows.append(k)
                        made.append(r)
                columns = [part.column(k).take(pa.array(rows, pa.int64())) for k in range(len(others))]
                columns.append(pa.array([r.to_bytes() for r in made], pa.binary()))
                columns += [pa.array([r.headers.get(h) for r in made], pa.string()) for h in _ADDED.values()]
                columns.append(pa.array([r.block for r in made], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return frame.mapInArrow(run, schema)
