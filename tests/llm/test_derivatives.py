"""Round-trip tests for WARC derivatives, using synthetic crawl data and simulated corruption."""

import base64
import gzip
import hashlib
import io
import json

import pytest

from statloom.llm.derivatives import build_derivatives
from statloom.llm.responses import parse_response, read_content
from statloom.llm.warc import read_records, serialize_record, write_archives
from tests.llm.corpora import prose, with_conflicting_columns

RECORDS_SCHEMA = "headers map<string, string>, block binary"
PAGE = "<title>Caf&eacute;</title><script>no()</script><h1>Héllo</h1><p>a  <a href='/x?a&amp;b'>link</a>\nWARC/1.1"
PAGE_TEXT = "Héllo\na link WARC/1.1"


def http(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def read_record_at(folder, row, kind):
    data = (folder / row[f"{kind}_file"]).read_bytes()[row[f"{kind}_offset"] :][
        : row[f"{kind}_length"]
    ]
    raw_headers, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    block = rest[:-4]
    digest = f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"
    assert headers["WARC-Block-Digest"] == row[f"{kind}_digest"] == digest
    assert (headers["WARC-Type"], headers["WARC-Record-ID"]) == (
        kind,
        row[f"{kind}_id"],
    )
    assert (headers.get("WARC-Refers-To"), headers.get("WARC-Target-URI")) == (
        row.record_id,
        row.url,
    )
    assert int(headers["Content-Length"]) == len(block)
    return headers, block


@pytest.mark.parametrize(
    "block, text",
    [
        (
            http(PAGE.encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1"),
            PAGE_TEXT,
        ),
        (http(b"<meta charset=cp1252>" + PAGE.encode("cp1252")), PAGE_TEXT),
        (
            http(PAGE.encode("utf-16"), "Content-Type: text/html; charset=unheard-of"),
            PAGE_TEXT,
        ),
        (http(gzip.compress(PAGE.encode()), "Content-Encoding: gzip"), PAGE_TEXT),
        (
            http(b"2\r\nab\r\n3;x\r\ncde\r\n0\r\n\r\n", "Transfer-Encoding: chunked"),
            "abcde",
        ),
        (http(b"<b>\xff", "content-type:\r\n text/plain"), "<b>�"),
        (http(b"damaged", "Content-Encoding: gzip"), None),
    ],
)
def test_decodes_response_body(block, text):
    content = read_content(parse_response(block))
    assert (content and content.text) == text


def test_derivatives_reference_source_response_and_preserve_headers(
    spark, frame, tmp_path
):
    def make_response(number, block, **extra_headers):
        base_headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": f"<urn:test:{number}>",
            "WARC-Target-URI": f"http://é/{number}",
        }
        return list((base_headers | extra_headers).items()), block

    long_text = prose(0, 400_000)
    rows = [
        make_response(
            1,
            http(PAGE.encode(), "Set-Cookie: a", "Set-Cookie: b"),
            **{"WARC-Payload-Digest": "sha1:KEPT"},
        )
    ] * 2
    rows += [
        make_response(2, http(b"\x89PNG", "Content-Type: image/png")),
        make_response(3, None),
        make_response(4, http(long_text.encode())),
    ]
    rows += [
        make_response(5, b"GET /", **{"WARC-Type": "request"}),
        ([("WARC-Type", "response")], b"bare"),
        (None, None),
    ]
    write_archives(
        with_conflicting_columns(frame(rows, RECORDS_SCHEMA)).coalesce(2),
        f"{tmp_path}/the crawl",
    )
    index = build_derivatives(
        spark, f"{tmp_path}/the crawl", str(folder := tmp_path / "out")
    ).collect()

    texts = {
        "<urn:test:1>": PAGE_TEXT,
        "<urn:test:2>": None,
        "<urn:test:3>": "",
        "<urn:test:4>": long_text,
        None: "bare",
    }
    assert len(index) == 6 and {row.record_id for row in index} == texts.keys()
    for row in index:
        headers, block = read_record_at(folder, row, "metadata")
        assert (
            headers.get("WARC-Concurrent-To") == row.conversion_id
            and row.block_digest_holds
        )
        assert (
            row.conversion_id and read_record_at(folder, row, "conversion")[1].decode()
        ) == texts[row.record_id]
        if row.record_id == "<urn:test:1>":
            envelope = json.loads(block)
            assert list(map(tuple, envelope["warc_headers"][:4])) == rows[0][0]
            assert envelope["http_headers"] == [
                ["Set-Cookie", "a"],
                ["Set-Cookie", "b"],
            ]
            assert envelope["title"] == "Café" and envelope["links"] == ["/x?a&b"]
            assert envelope["payload_digest"] == "sha1:KEPT"


def test_corrupt_record_does_not_affect_other_records():
    def read_defects(data):
        return [
            record.defect
            for record in read_records(io.BufferedReader(io.BytesIO(data)))
        ]

    compressed = serialize_record(
        [("WARC-Target-URI", "a\r\nb")], prose(0, 100).encode()
    )
    uncompressed = gzip.decompress(compressed)
    corrupted = (
        uncompressed
        + b"noise\nWARC/1.0\nContent-Length: x\n\n"
        + uncompressed
        + uncompressed[:-20]
    )
    assert read_defects(corrupted) == [None, "malformed", None, "truncated"]
    assert read_defects(compressed + compressed[:-40]) == [None, "truncated"]
    assert read_defects(b"") == []


def test_empty_input_returns_empty_index(spark, frame, tmp_path):
    write_archives(frame([], RECORDS_SCHEMA), f"{tmp_path}/crawl")
    assert (
        build_derivatives(spark, f"{tmp_path}/crawl", f"{tmp_path}/out").collect() == []
    )
