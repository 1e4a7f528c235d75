"""All archives and pages in this module are synthetic, and some are deliberately corrupt."""

import base64
import gzip
import hashlib
import io
import json
import random
import time
import zlib
from collections import Counter
from html.parser import HTMLParser
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loglode.llm.warc.archives import (
    _parse_archive,
    list_archives,
    read_archives,
    build_response_records,
    write_archives,
)
from loglode.llm.warc.derivatives import build_derivatives, derive_records
from loglode.llm.warc.gzip_members import GzipMemberReader
from loglode.llm.warc.payloads import parse_page, split_response
from loglode.llm.warc.records import HeaderFields, Record, verify_digest, compute_digest
from tests.llm.corpora import documents

FETCHES_SCHEMA = (
    "record_id string, url string, date string, http_head string, body binary"
)
HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2"
)
HTML_PAGE = """<title>A &amp; B</title><script>x = "</p>";</script><!-- <p>hidden --><meta name=lang content='en'>
<p>One   <b>bold</b>ly\r\n\r\nWARC/1.1 said<br>1 < 2
<a title="a>b" href="/next?x=1&amp;y=2">café</a><td>cell""".encode()
EXPECTED_TEXT = "A & B\nOne boldly WARC/1.1 said\n1 < 2 café cell"
DATE = "2025-01-01T00:00:00Z"


def collect_derived_records(spark, tmp_path, rows):
    archives = write_archives(
        build_response_records(documents(spark, rows, FETCHES_SCHEMA)),
        str(tmp_path / "the crawl"),
    )
    files = build_derivatives(archives, str(tmp_path / "derived"))
    return (
        read_archives(files)
        .where("warc_type != 'warcinfo'")
        .orderBy("refers_to", "warc_type")
        .collect()
    )


def test_derivatives_preserve_ids_headers_and_digests(spark, tmp_path):
    conversion, metadata = collect_derived_records(
        spark,
        tmp_path,
        [("<urn:x:1>", "http://example.org/", DATE, HTTP_HEAD, HTML_PAGE)],
    )
    assert conversion.file.endswith(".warc.wet.gz") and metadata.file.endswith(
        ".warc.wat.gz"
    )
    assert conversion.block.decode() == EXPECTED_TEXT
    for record in conversion, metadata:
        fields = HeaderFields(record.header)
        assert (record.refers_to, record.target_uri) == (
            "<urn:x:1>",
            "http://example.org/",
        )
        assert fields.get("warc-date") == DATE
        assert fields.get("source-payload-digest") == compute_digest(
            HTML_PAGE
        ) and verify_digest(record.block_digest, record.block)

    crawl_df = read_archives(list_archives(spark, str(tmp_path / "the crawl")))
    (response,) = crawl_df.where("warc_type = 'response'").collect()
    wat_entry = json.loads(metadata.block)
    payload = wat_entry["Envelope"]["Payload-Metadata"]
    assert wat_entry["Conversion"] == {"Record-ID": conversion.record_id}
    assert (
        wat_entry["Envelope"]["WARC-Header-Metadata"]
        == HeaderFields(response.header).as_dict()
    )
    assert payload["Block-Digest-Holds"] and payload["Payload-Digest-Holds"]
    assert payload["HTTP-Response-Metadata"]["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a=1", "b=2"],
    }
    assert payload["HTTP-Response-Metadata"]["HTML-Metadata"] == {
        "Head": {"Title": "A & B", "Metas": [{"name": "lang", "content": "en"}]},
        "Links": [{"path": "A@/href", "url": "/next?x=1&y=2", "text": "café"}],
    }


def test_edge_case_responses(spark, tmp_path):
    large_body = b"word " * 1_200_000
    rows = [
        (None, None, None, None, None),
        ("<urn:x:1>", "http://example.org/\r\nWARC-Type: forged", DATE, HTTP_HEAD, b""),
        *[("<urn:x:2>", None, DATE, HTTP_HEAD, large_body)] * 2,
        (
            "<urn:x:3>",
            None,
            DATE,
            "HTTP/1.1 200 OK\r\nContent-Type: image/png",
            b"\x89PNG",
        ),
    ]
    derived = collect_derived_records(spark, tmp_path, rows)
    conversions = [
        (row.refers_to, row.block) for row in derived if row.warc_type == "conversion"
    ]
    assert conversions == [
        (None, b""),
        ("<urn:x:1>", b""),
        *[("<urn:x:2>", large_body.strip())] * 2,
    ]
    assert len(derived) == 9 and json.loads(derived[-1].block)["Conversion"] == {
        "Skipped": "not text"
    }
    assert derived[2].target_uri == "http://example.org/%0D%0AWARC-Type: forged"


def test_empty_table(spark, tmp_path):
    assert collect_derived_records(spark, tmp_path, []) == []


def test_files_roll_over_and_contain_one_gzip_member_per_record(spark, tmp_path):
    rows = [(f"<urn:x:{i}>", None, DATE, HTTP_HEAD, HTML_PAGE) for i in range(20)]
    records = build_response_records(
        documents(spark, rows, FETCHES_SCHEMA, partitions=1)
    )
    files = write_archives(records, str(tmp_path / "crawl"), file_bytes=2000).collect()
    assert len(files) > 3 and sum(file.n_records - 1 for file in files) == 20
    for file in files:
        remaining = Path(file.file.removeprefix("file:")).read_bytes()
        members = []
        while remaining:
            members.append(
                (decompressor := zlib.decompressobj(31)).decompress(remaining)
            )
            remaining = decompressor.unused_data
        assert len(members) == file.n_records and members[0].startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
    with pytest.raises(FileExistsError):
        write_archives(records, str(tmp_path / "crawl"))


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    valid_record = Record.new(
        {"WARC-Type": "response"}, f"{HTTP_HEAD}\r\n\r\nhello".encode()
    ).serialized()
    (tmp_path / "a.warc").write_bytes(
        valid_record
        + b"junk\r\n"
        + valid_record.replace(b"hello", b"jello")
        + valid_record[:-7]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.0\r\n\r\n" + valid_record)
        + gzip.compress(valid_record)[:30]
    )
    records = read_archives(list_archives(spark, str(tmp_path)))
    errors = [row.damage for row in records.orderBy("file", "record_number").collect()]
    assert errors == [None, None, "truncated", "bad length", None, "bad compression"]
    wat_entries = (
        json.loads(row.block)
        for row in derive_records(records).where("warc_type = 'metadata'").collect()
    )
    status_counts = Counter(
        (
            entry["Container"]["Damage"],
            entry["Envelope"]["Payload-Metadata"]["Block-Digest-Holds"],
        )
        for entry in wat_entries
    )
    unreadable_counts = {("bad length", None): 1, ("bad compression", None): 1}
    assert status_counts == {
        (None, True): 2,
        (None, False): 1,
        ("truncated", False): 1,
        **unreadable_counts,
    }


def decompress_members(compressed):
    return GzipMemberReader(io.BytesIO(compressed)).read()


@given(
    st.lists(
        st.binary()
        | st.sampled_from([bytes(1 << 16), random.Random(0).randbytes(40_000)]),
        max_size=6,
    )
)
def test_reads_concatenated_gzip_members(contents):
    for padding in b"", bytes(3), bytes(40_000):
        assert decompress_members(
            b"".join(gzip.compress(content, 1) + padding for content in contents)
        ) == b"".join(contents)


def test_truncated_member_or_bad_checksum_raises():
    member = gzip.compress(HTML_PAGE)
    for length in range(1, len(member)):
        with pytest.raises(EOFError):
            decompress_members(member + member[:length])
    with pytest.raises(zlib.error):
        decompress_members(member[:-8] + bytes(4) + member[-4:])


@given(st.binary(), st.sampled_from(["md5", "sha1", "sha256", "sha512"]))
def test_digest_encoding_matches_standard_library(data, algorithm):
    assert (
        compute_digest(data)
        == f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"
    )
    for encode in base64.b32encode, base64.b16encode:
        digest = f"{algorithm}:{encode(hashlib.new(algorithm, data).digest()).decode()}"
        assert verify_digest(digest, data) and not verify_digest(digest, data + b"!")


@pytest.mark.parametrize(
    "headers, body",
    [
        (b"Content-Type: text/plain; charset=ISO-8859-1", b"caf\xe9"),
        (b"Content-Type: text/html", b"<meta charset='latin-1'>caf\xe9"),
        (b"Content-Type: text/html;\r\n charset=no-such", "café".encode()),
        (b"Content-Type: text/html", "café".encode("utf-16")),
        (b"Content-Encoding: gzip", gzip.compress("café".encode(), mtime=0)),
        (b"Content-Encoding: gzip", "café".encode()),
        (b"Content-Encoding: deflate", zlib.compress("café".encode(), wbits=-15)),
        (b"Content-Encoding: br", pa.compress("café".encode(), "brotli", asbytes=True)),
        (b"Content-Encoding: br", "<p>café".encode()),
        (
            b"Content-Encoding: zstd, gzip",
            gzip.compress(pa.compress("café".encode(), "zstd", asbytes=True), mtime=0),
        ),
        (b"Transfer-Encoding: chunked", b"2\r\nca\r\n3;x=y\r\nf\xc3\xa9\r\n0\r\n\r\n"),
        (b"Transfer-Encoding: chunked", "café".encode()),
    ],
)
def test_decodes_charsets_and_http_encodings(headers, body):
    assert (
        parse_page(
            *split_response(b"HTTP/1.1 200 OK\r\n%b\r\n\r\n%b" % (headers, body)), 100
        ).text
        == "café"
    )


def test_enforces_decompressed_size_limit():
    with pytest.raises(ValueError, match="limit"):
        parse_page(
            HeaderFields("HTTP/1.1 200 OK\nContent-Encoding: gzip"),
            gzip.compress(bytes(10_000)),
            100,
        )
    assert parse_page(
        HeaderFields("HTTP/1.1 200 OK\nContent-Encoding: gzip"),
        gzip.compress(b"x" * 10_000),
        None,
    ).text


def make_gzip_members(count, filler=b""):
    headers = (
        {"WARC-Type": "response", "WARC-Record-ID": f"<urn:x:{i}>"}
        for i in range(count)
    )
    return [
        gzip.compress(
            Record.new(header, HTTP_HEAD.encode() + b"\r\n\r\nhi" + filler).serialized()
        )
        for header in headers
    ]


@pytest.mark.parametrize(
    "filler", [b"", random.Random(0).randbytes(40_000)], ids=["short", "long"]
)
def test_single_corrupt_byte_loses_at_most_one_record(filler):
    members = make_gzip_members(4, filler)
    expected = list(
        _parse_archive(
            io.BufferedReader(io.BytesIO(archive := b"".join(members))), "a.warc.gz"
        )
    )
    for offset in range(0, len(archive), len(archive) // 700 + 1):
        corrupted = (
            archive[:offset] + bytes([archive[offset] ^ 0x55]) + archive[offset + 1 :]
        )
        actual = list(
            _parse_archive(io.BufferedReader(io.BytesIO(corrupted)), "a.warc.gz")
        )
        assert sum(record in actual for record in expected) >= 3 and (
            actual == expected or any(error for _, error in actual)
        )


def test_corrupt_member_is_reported_in_derivatives(spark, tmp_path):
    members = make_gzip_members(100)
    members[3] = members[3][:60] + bytes([members[3][60] ^ 0xFF]) + members[3][61:]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    derived = derive_records(
        read_archives(list_archives(spark, str(tmp_path)))
    ).collect()
    assert {row.refers_to for row in derived if row.block == b"hi"} == {
        f"<urn:x:{n}>" for n in range(100) if n != 3
    }
    containers = [
        json.loads(row.block)["Container"]
        for row in derived
        if row.warc_type == "metadata"
    ]
    assert {
        container["Record-Number"]: container["Damage"]
        for container in containers
        if container["Damage"]
    } == {3: "bad compression"}
    assert len(derived) == 199


def test_oversized_numeric_entity_preserves_text():
    page = f"<p>a &#{'9' * 5000}; b &#{'0' * 5000}65; c".encode()
    assert parse_page(HeaderFields(""), page, None).text == "a � b A c"


@pytest.mark.parametrize(
    "unit",
    ['x="<a y" ', "<a x='", '<a x="', "<a ", "<a x=  ", "<script ", "<!-", "&#1"],
)
def test_parses_pathological_html_in_linear_time(unit):
    start_time = time.process_time()
    parse_page(
        HeaderFields(""), b"<a " + unit.encode() * (1_000_000 // len(unit)), None
    )
    assert time.process_time() - start_time < 5


@given(
    st.lists(
        st.sampled_from(
            [
                "<p>",
                "</p>",
                "<b>",
                "<a href='u>v'>",
                "<!--x-->",
                "one ",
                "2",
                "&lt;",
                "&#233;",
            ]
        )
    )
)
def test_text_and_links_match_standard_library_parser(parts):
    class ReferenceParser(HTMLParser):
        text, links = "", ()

        def handle_starttag(self, tag, attributes):
            self.handle_endtag(tag)
            self.links += tuple(value for _, value in attributes)

        def handle_endtag(self, tag):
            self.text += "\n" * (tag == "p")

        def handle_data(self, data):
            self.text += data

    reference = ReferenceParser()
    page = parse_page(HeaderFields(""), "".join(parts).encode(), None)
    reference.feed("".join(parts))
    reference.close()
    assert page.text.splitlines() == [
        " ".join(line.split()) for line in reference.text.splitlines() if line.strip()
    ]
    assert tuple(link["url"] for link in page.links) == reference.links
