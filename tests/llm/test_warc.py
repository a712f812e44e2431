"""Tests for WARC I/O and derived records. All pages are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import json
import time
import zlib

import pytest

from rainledger.llm.markup import parse_page
from rainledger.llm.warc import read_warc, write_warc
from rainledger.llm.warc_derivatives import derive_records
from tests.llm.corpus import add_conflicting_columns

PAGE_HTML = (
    '<!DOCTYPE html><html lang="fr-CA"><title>Café &amp; thé</title><script>var t="</p>";</script>'
    '<!-- <p>hidden --><p>Un <b>grand</b>\n café<br>1 < 2 <a title="a>b" href="/menu?a=1&amp;b">menu</a>'
)
EXPECTED_TEXT = "Café & thé\nUn grand café\n1 < 2 menu"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(
    name, payload, http_headers="Content-Type: text/html", kind="response", more=""
):
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload
    header = (
        f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:test:{name}>\r\nWARC-Date: 2010-01-01T00:00:00Z\r\n"
        f"WARC-Target-URI: http://example.org/{name}\r\n{more}Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block


def make_warc_df(spark, records):
    return spark.createDataFrame([(record,) for record in records], "record binary")


def opened(record):
    header, _, block = bytes(record).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1"
    assert (fields["Content-Length"], fields["WARC-Block-Digest"]) == (
        str(len(block)),
        sha1(block),
    )
    return fields, block


def test_derives_linked_metadata_and_text_records_from_response(spark):
    http_headers = (
        "Content-Type: text/html\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2;\r\n\tPath=/"
    )
    source = response(
        "a",
        PAGE_HTML.encode(),
        http_headers,
        more="WARC-Payload-Digest: sha256:given\r\nWARC-IP-Address: ::1\r\n",
    )
    rows = (
        derive_records(make_warc_df(spark, [source])).orderBy("record_type").collect()
    )
    (conversion, text), (metadata, metadata_body) = (opened(row.record) for row in rows)

    assert text.decode() == EXPECTED_TEXT
    for fields, row in zip((conversion, metadata), rows, strict=True):
        assert fields["WARC-Refers-To"] == row.refers_to == "<urn:test:a>"
        assert (fields["WARC-Type"], fields["WARC-Record-ID"]) == (
            row.record_type,
            row.record_id,
        )
        assert (fields["WARC-Target-URI"], fields["WARC-Date"]) == (
            "http://example.org/a",
            "2010-01-01T00:00:00Z",
        )
        assert fields["WARC-Source-Block-Digest"] == sha1(
            source.partition(b"\r\n\r\n")[2]
        )
        assert fields["WARC-Source-Payload-Digest"] == "sha256:given"
    assert (
        metadata["WARC-Concurrent-To"]
        == conversion["WARC-Record-ID"]
        != metadata["WARC-Record-ID"]
    )

    metadata_body = json.loads(metadata_body)
    assert (
        metadata_body["warc_headers"][-2] == ["WARC-IP-Address", "::1"]
        and len(metadata_body["warc_headers"]) == 7
    )
    assert metadata_body["http_headers"][1:] == [
        ["Set-Cookie", "a=1"],
        ["Set-Cookie", "b=2; Path=/"],
    ]
    page_attributes = [
        metadata_body[name]
        for name in ("http_status", "title", "declared_language", "links")
    ]
    assert page_attributes == [200, "Café & thé", "fr-CA", ["/menu?a=1&b"]]


def test_payloads_are_decompressed_and_decoded(spark):
    gzipped = gzip.compress(PAGE_HTML.encode())
    chunks = (
        b"a;x=1\r\n"
        + gzipped[:10]
        + b"\r\n%x\r\n" % (len(gzipped) - 10)
        + gzipped[10:]
        + b"\r\n0\r\n\r\n"
    )
    sources = [
        response(
            "chunked", chunks, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
        ),
        response("joined", PAGE_HTML.encode(), "Transfer-Encoding: chunked"),
        response(
            "deflate", zlib.compress(PAGE_HTML.encode()), "Content-Encoding: deflate"
        ),
        response(
            "raw",
            zlib.compress(PAGE_HTML.encode(), wbits=-15),
            "Content-Encoding: deflate",
        ),
        response(
            "latin",
            PAGE_HTML.encode("latin-1"),
            "content-type: text/html; charset=ISO-8859-1",
        ),
        response("meta", b"<meta charset='cp1252'>" + PAGE_HTML.encode("cp1252")),
        response("marked", PAGE_HTML.encode("utf-16")),
        response("unknown", PAGE_HTML.encode(), "Content-Type: text/html; charset=hex"),
        response("plain", EXPECTED_TEXT.encode(), "Content-Type: text/plain"),
    ]
    conversions = (
        derive_records(make_warc_df(spark, sources))
        .filter("record_type = 'conversion'")
        .collect()
    )
    assert [opened(row.record)[1].decode() for row in conversions] == [
        EXPECTED_TEXT
    ] * len(sources)


@pytest.mark.parametrize("compressed", [True, False])
def test_records_round_trip_byte_for_byte(spark, tmp_path, compressed):
    nested = b"\r\n\r\n" + response("inner", b"x") + b"\r\n\r\n"
    records = [
        response("binary", bytes(range(256))),
        response("nested", nested),
        response("page", PAGE_HTML.encode()),
    ]
    write_warc(
        make_warc_df(spark, [*records, None]).coalesce(1),
        str(tmp_path / "crawl"),
        compressed,
    )
    stored_df = read_warc(spark, str(tmp_path / "crawl"))
    assert [row.record for row in stored_df.orderBy("number").collect()] == records

    write_warc(derive_records(stored_df), str(tmp_path / "derived"), compressed)
    expected = derive_records(make_warc_df(spark, records)).select("record").collect()
    assert sorted(
        read_warc(spark, str(tmp_path / "derived")).select("record").collect()
    ) == sorted(expected)


def test_truncated_file_ends_with_null_record(spark, tmp_path):
    records = [response(name, PAGE_HTML.encode()) for name in "abc"]
    (tmp_path / "cut.warc.gz").write_bytes(
        b"".join(gzip.compress(record + b"\r\n\r\n") for record in records)[:-60]
    )
    assert [row.record for row in read_warc(spark, str(tmp_path)).collect()] == [
        *records[:2],
        None,
    ]


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        "<a href='",
        "<p '",
        "<script>",
        "<!--",
        "&#1",
        "1",
        "<html ",
        " ",
        '"',
    ],
)
def test_parses_adversarial_markup_in_linear_time(piece):
    start_time = time.perf_counter()
    parse_page("<a &#" + piece * 100_000)
    assert time.perf_counter() - start_time < 5


def test_handles_edge_cases(spark):
    bad_digest_header = f"WARC-Block-Digest: {sha1(b'other')}\r\n"
    records = [
        *[None, b"", b"no record", response("request", b"", kind="request")],
        *[response("empty", b"")] * 2,
        response("image", b"\x89PNG", "Content-Type: image/png"),
        response("broken", b"not gzip", "Content-Encoding: gzip"),
        response("bomb", gzip.compress(bytes(3_000_000)), "Content-Encoding: gzip"),
        response("altered", b"x", more=bad_digest_header),
        response("long", b"<p>word" * 300_000),
        b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: ftp://example.org/bare\r\n\r\nno header",
    ]
    derived = derive_records(
        add_conflicting_columns(
            make_warc_df(spark, records), "block", "problem", "source"
        ),
        2_500_000,
    ).collect()
    assert len(derived) == 13 and all(
        opened(row.record)[0]["WARC-Refers-To"] for row in derived
    )
    conversions = [row for row in derived if row.record_type == "conversion"]
    lengths = [
        (row.target_uri.split("/")[-1], row.content_length) for row in conversions
    ]
    assert lengths == [
        ("empty", 0),
        ("empty", 0),
        ("altered", 1),
        ("long", 1_499_999),
        ("bare", 9),
    ]
    assert {row.target_uri.split("/")[-1] for row in derived if row.problem} == {
        "image",
        "broken",
        "bomb",
        "altered",
    }
    assert derive_records(make_warc_df(spark, [])).isEmpty()
