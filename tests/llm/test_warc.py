import gzip
import hashlib
import time
import zlib
from base64 import b32encode

import zstandard

from weekcast.llm import warc

PAGE = (
    "<html><head><title>A &amp; B</title><style>p{}</style><script>var t='</p>';</script></head>"
    "<body><!-- no --><h1>Head</h1><p>One<b> two</b><br>thr&eacute;e 1 < 2</p></body></html>"
)


def response(payload: bytes, http=b"Content-Type: text/html; charset=utf-8", kind="response", extra="") -> bytes:
    block = b"HTTP/1.1 200 OK\r\n" + http + b"\r\n\r\n" + payload
    head = (
        f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/\r\n"
        f"{extra}WARC-Date: 2026-01-05T00:00:00Z\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return head.encode() + block + b"\r\n\r\n"


def sha1(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def test_records_link_to_their_source(spark):
    rows = [(1, response(PAGE.encode()), "x")]
    made = warc.derivatives(spark.createDataFrame(rows, "page_id long, record binary, block string")).collect()
    assert [r.warc_type for r in made] == ["metadata", "conversion"]
    metadata, text = made
    assert bytes(text.block).decode() == "A & B\nHead\nOne two\nthrée 1 < 2"
    assert b"http-status: 200" in metadata.block and b"title: A & B" in metadata.block
    assert b"http-content-type: text/html; charset=utf-8" in metadata.block
    for r in made:
        assert r.page_id == 1 and r.refers_to == "<urn:uuid:1>" and r.target_uri == "http://a.example/"
        assert r.source_digest == sha1(PAGE.encode()) and r.block_digest == sha1(bytes(r.block))
        again = warc.parse(bytes(r.record))
        assert again.block == bytes(r.block) and again.headers["warc-refers-to"] == "<urn:uuid:1>"
        assert again.headers["warc-date"] == "2026-01-05T00:00:00Z"
    assert metadata.record_id != text.record_id


def test_encodings_digests_and_other_types():
    latin = warc.derive(warc.parse(response("<p>é".encode("latin-1"), b"Content-Type: text/html; charset=ISO-8859-1")))
    assert latin[1].block.decode() == "é"
    kept = warc.derive(warc.parse(response(b"plain <b>", b"Content-Type: text/plain", extra="WARC-Payload-Digest: md5:1\r\n")))
    assert kept[1].block == b"plain <b>" and kept[1].headers["WARC-Source-Payload-Digest"] == "md5:1"
    assert warc.derive(warc.parse(response(b"", kind="request"))) == []
    assert warc.derive(warc.parse(response(b"x", b"Content-Type: text/html; charset=no-such")))[1].block == b"x"


def test_odd_rows(spark):
    rows = [(1, None), (2, b""), (3, b"junk"), (4, response(b"")), (4, response(b"")), (5, response(b"<p>a" * 500_000))]
    frame = spark.createDataFrame(rows, "page_id long, record binary")
    assert sorted(r.page_id for r in warc.derivatives(frame).collect()) == [4, 4, 4, 4, 5, 5]
    assert warc.derivatives(frame.where("false")).count() == 0


def test_text_of_chunked_and_compressed_payloads():
    page = "<html><body><p>Grüße aus dem Archiv</p></body></html>".encode()
    raw = zlib.compressobj(wbits=-zlib.MAX_WBITS)

    def chunked(data):
        return b"".join(b"%x\r\n%s\r\n" % (len(data[i : i + 9]), data[i : i + 9]) for i in range(0, len(data), 9)) + b"0\r\n\r\n"

    cases = [
        ("Transfer-Encoding: chunked", chunked(page)),
        ("Transfer-Encoding: chunked", page),
        ("Content-Encoding: gzip", gzip.compress(page)),
        ("Content-Encoding: gzip", page),
        ("Content-Encoding: zstd", zstandard.compress(page[:20]) + zstandard.compress(page[20:])),
        ("Content-Encoding: zstd", page),
        ("Content-Encoding: br", page),
        ("Content-Encoding: deflate", zlib.compress(page)),
        ("Content-Encoding: deflate", raw.compress(page) + raw.flush()),
        ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunked(gzip.compress(page))),
    ]
    for header, payload in cases:
        block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n{header}\r\n\r\n".encode() + payload
        metadata, conversion = warc.derive(warc.Record({"warc-type": "response"}, block))
        assert conversion.block.decode() == "Grüße aus dem Archiv", header
        assert conversion.headers["WARC-Source-Payload-Digest"] == warc.digest(payload)


def test_a_payload_that_cannot_be_decoded_has_metadata_only():
    made = warc.derive(warc.parse(response(b"\x8b\x02\x80\xff\0", b"Content-Type: text/html\r\nContent-Encoding: br")))
    assert [r.headers["WARC-Type"] for r in made] == ["metadata"]
    assert b"http-content-encoding: br" in made[0].block


def test_time_on_unclosed_tags_follows_the_length():
    for tag in (b"<title>", b"<title ", b"<br ", b"<!-- ", b"<script>", b"</p", b"&amp"):
        start = time.process_time()
        warc.derive(warc.parse(response(b"<p>x</p>" + tag * 100_000)))
        assert time.process_time() - start < 1, tag
