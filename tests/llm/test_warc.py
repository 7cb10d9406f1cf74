"""Tests for WARC I/O and WAT/WET derivatives. All records are synthetic, some deliberately corrupt."""

import gzip
import hashlib
import json
from base64 import b32encode

import pytest

from kudoscope.llm.warc import to_arrow_uri, parse_fields, read_warc, write_warc
from kudoscope.llm.warc_derivatives import build_derivatives, derive_records
from tests.llm.corpus import (
    sort_rows,
    collect_sorted_rows,
    table,
    with_colliding_columns,
)

RECORD_SCHEMA = "header STRING, block BINARY"
PAGE = b"<title>T &amp; U</title><nav><a href='/a?b&amp;c'>Home</a></nav><p>Caf\xc3\xa9  au lait"


def sha1(data):
    return f"sha1:{b32encode(hashlib.sha1(data).digest()).decode()}"


def make_warc_record(name, block, record_type="response", *extra_headers):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <urn:{name}>",
        "WARC-Date: 2024-01-30T00:00:00Z",
        f"WARC-Target-URI: http://a.example/{name}",
        *extra_headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines), block


def make_http_response(payload, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload


def serialise_record(header, block):
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_derived_records_preserve_source_id_headers_and_digests(spark):
    block = make_http_response(
        PAGE, "Content-Type: text/html", "Vary: a", "Vary: b,", "\tc"
    )
    digests = f"WARC-Payload-Digest: {sha1(PAGE)}", f"WARC-Block-Digest: {sha1(block)}"
    source = make_warc_record("page", block, "response", *digests)

    metadata, conversion = derive_records(
        table(spark, RECORD_SCHEMA, [source])
    ).collect()
    for row, record_type in ((metadata, "metadata"), (conversion, "conversion")):
        assert (row.refers_to, row.digests_match) == ("<urn:page>", True)
        assert dict(parse_fields(row.header)).items() >= {
            ("WARC-Type", record_type),
            ("WARC-Record-ID", row.record_id),
            ("WARC-Refers-To", "<urn:page>"),
            ("WARC-Target-URI", "http://a.example/page"),
            ("WARC-Date", "2024-01-30T00:00:00Z"),
            ("WARC-Block-Digest", sha1(row.block)),
            ("Content-Length", str(len(row.block))),
        }
    assert conversion.block.decode() == "Home\nCafé au lait"
    content = json.loads(metadata.block)
    assert content["Conversion-Record-ID"] == conversion.record_id != metadata.record_id
    assert content["Envelope"]["WARC-Header-Metadata"] == dict(parse_fields(source[0]))
    response = content["Envelope"]["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert response["Headers"] == {"Content-Type": "text/html", "Vary": ["a", "b, c"]}
    assert response["Entity-Digest"] == conversion.source_digest == sha1(PAGE)
    assert response["HTML-Metadata"] == {
        "Head": {"Title": "T & U"},
        "Links": [{"path": "A@/href", "url": "/a?b&c"}],
    }


def test_edge_case_responses_are_converted_or_rejected(spark):
    compressed = gzip.compress(b"zipped")
    gzip_header = "Content-Encoding: gzip"
    chunks = b"3\r\n%b\r\n%x;note\r\n%b\r\n0\r\n\r\n" % (
        compressed[:3],
        len(compressed) - 3,
        compressed[3:],
    )
    converted_cases = {
        "chunked": (
            make_http_response(chunks, gzip_header, "Transfer-Encoding: chunked"),
            "zipped",
        ),
        "declared": (
            make_http_response(
                b"caf\xe9", "Content-Type: text/html; charset=ISO-8859-1"
            ),
            "café",
        ),
        "in markup": (make_http_response(b"<meta charset='cp1252'>\x80"), "€"),
        "no such charset": (
            make_http_response(b"\xff", "Content-Type: text/html; charset=zip"),
            "\ufffd",
        ),
        "wider": (
            make_http_response(b"<meta charset=latin1>\x93quoted\x94"),
            "“quoted”",
        ),
        "not wide": (make_http_response("<meta charset=utf-16>é".encode()), "é"),
        "bad header": (
            make_http_response(
                b"<meta charset=koi8-r>\xc4", "Content-Type: ;charset=none"
            ),
            "д",
        ),
        "no charset at all": (
            make_http_response(b"<meta charset=unicode_escape>\\x41"),
            "\\x41",
        ),
        "plain": (make_http_response(b"<b>\n", "content-type: text/plain"), "<b>\n"),
        "empty": (make_http_response(b""), ""),
        "long": (
            make_http_response(b"<p>word" * 400_000),
            "\n".join(["word"] * 400_000),
        ),
    }
    rejected_cases = {
        "image": (
            make_http_response(b"\x89PNG", "Content-Type: image/png"),
            "no text in image/png",
        ),
        "damaged": (make_http_response(b"not gzip", gzip_header), "damaged gzip body"),
        "bomb": (
            make_http_response(gzip.compress(bytes(10**6)), gzip_header),
            "body too large when inflated",
        ),
        "dns": (b"a.example. 60 IN A 192.0.2.1", "not an HTTP response"),
    }
    rows = [
        make_warc_record(name, block)
        for name, (block, _) in (converted_cases | rejected_cases).items()
    ]
    rows += [
        make_warc_record("asked", b"GET /", "request"),
        (None, b"no header"),
        (None, None),
    ]

    derived = derive_records(
        with_colliding_columns(table(spark, RECORD_SCHEMA, rows)), 10**5
    ).collect()
    texts = {
        row.refers_to: row.block for row in derived if row.record_type == "conversion"
    }
    assert texts == {
        f"<urn:{name}>": text.encode() for name, (_, text) in converted_cases.items()
    }
    errors = {row.refers_to: row.problem for row in derived if row.problem}
    assert errors == {
        f"<urn:{name}>": error for name, (_, error) in rejected_cases.items()
    }
    assert len(derived) == 2 * len(converted_cases) + len(rejected_cases)


def test_handles_digest_mismatches_missing_fields_and_duplicates(spark):
    mismatched = make_warc_record(
        "wrong",
        make_http_response(b"a"),
        "response",
        f"WARC-Payload-Digest: {sha1(b'b')}",
    )
    records = table(
        spark,
        RECORD_SCHEMA,
        [mismatched, mismatched, ("WARC/1.1\nwarc-type: Response", None)],
    )

    *duplicate_rows, minimal_row = derive_records(records).collect()
    assert (
        duplicate_rows[:2] == duplicate_rows[2:]
        and duplicate_rows[0].digests_match is False
    )
    assert (
        minimal_row.refers_to.startswith("<urn:uuid:")
        and minimal_row.digests_match is None
    )
    assert derive_records(records.limit(0)).collect() == []


def test_duplicate_headers_use_first_value(spark):
    block = make_http_response(
        b"<b>", "Content-Type: text/plain", "Content-Type: image/png"
    )
    source = make_warc_record(
        "first", block, "response", "WARC-Record-ID: <urn:second>"
    )

    _, conversion = derive_records(table(spark, RECORD_SCHEMA, [source])).collect()
    assert (conversion.refers_to, conversion.block) == ("<urn:first>", b"<b>")


def test_warc_write_read_round_trip(spark, tmp_path):
    nested_record = serialise_record(*make_warc_record("inner", b"looks like a record"))
    rows = [
        make_warc_record("a", nested_record),
        make_warc_record("b", b""),
        make_warc_record("c", bytes(range(256)) * 20_000),
    ] * 2
    records = table(spark, RECORD_SCHEMA, [*rows, (None, None)])
    folder = tmp_path / "odd name 100%"

    assert write_warc(records.repartition(2), str(folder)) == 6
    assert collect_sorted_rows(
        read_warc(spark, str(folder)), "header", "block"
    ) == sort_rows(rows)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in folder.glob("*.warc.gz")
    )
    assert len(decompressed) == sum(len(serialise_record(*row)) for row in rows)
    with pytest.raises(FileExistsError):
        write_warc(records, str(folder))
    assert write_warc(records.limit(0), f"{tmp_path}/none") == 0
    assert read_warc(spark, f"{tmp_path}/none").collect() == []


def test_hadoop_s3_schemes_are_converted_for_arrow():
    assert {to_arrow_uri(f"{scheme}://a/b") for scheme in ("s3", "s3a", "s3n")} == {
        "s3://a/b"
    }
    assert to_arrow_uri("hdfs://a/s3a://b") == "hdfs://a/s3a://b"


def test_builds_derivatives_from_intact_records_in_corrupt_files(spark, tmp_path):
    a, b, c, d = (
        serialise_record(*make_warc_record(name, make_http_response(name.encode())))
        for name in "abcd"
    )
    source = tmp_path / "crawl"
    target = f"{tmp_path}/derived"
    source.mkdir()
    (source / "plain.warc").write_bytes(a + b"junk\r\nmore junk\r\n" + b + d[:-9])
    (source / "cut.warc.gz").write_bytes(gzip.compress(c) + gzip.compress(d)[:30])

    assert build_derivatives(spark, str(source), target) == {
        "wat": 3,
        "wet": 3,
        "damage": 3,
    }
    assert collect_sorted_rows(read_warc(spark, f"{target}/wet"), "block") == [
        (b"a",),
        (b"b",),
        (b"c",),
    ]
