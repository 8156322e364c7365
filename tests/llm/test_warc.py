"""Tests for reading and writing WARC files. All archives, including the corrupt ones, are synthetic."""

import gzip
import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm import queries
from tablewright.llm.warc_format import (
    FormatError,
    encode_chunked,
    extract_http_payload,
    decode_chunked,
)
from tablewright.llm.warc_reader import read_warc
from tablewright.llm.warc_writer import WarcWriter
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import create_documents_df, generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_BODY = b"5;note=1\r\nhello\r\nB\r\n big world!\r\n0\r\nX: y\r\n\r\n"
HTTP_RESPONSE = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n" + CHUNKED_BODY


def make_warc_record(record_type, block, **fields):
    header_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def segments(name, total=len(HTTP_RESPONSE)):
    return [
        make_warc_record(
            "response",
            HTTP_RESPONSE[:30],
            Record_ID=name,
            Target_URI=name,
            Segment_Number=1,
        ),
        make_warc_record(
            "continuation",
            HTTP_RESPONSE[30:60],
            Segment_Origin_ID=name,
            Segment_Number=2,
        ),
        make_warc_record(
            "continuation",
            HTTP_RESPONSE[60:],
            Segment_Origin_ID=name,
            Segment_Number=3,
            Segment_Total_Length=total,
        ),
    ]


@given(st.binary(max_size=200), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_size):
    assert decode_chunked(encode_chunked(payload, chunk_size)) == payload


@pytest.mark.parametrize(
    "body",
    [
        b"",
        b"5\r\nabc",
        b"3\r\nabcd\r\n0\r\n\r\n",
        b"3\r\nabc\r\n",
        b"zz\r\n",
        b"f" * 30 + b"\r\n",
    ],
)
def test_rejects_malformed_chunked_body(body):
    with pytest.raises(FormatError):
        decode_chunked(body)


def test_transfer_encodings_are_decoded_in_reverse_order():
    header = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: gzip,\r\n chunked\r\n\r\n"
    message = header + encode_chunked(gzip.compress(b"body"), 7)
    assert (
        extract_http_payload(message)
        == extract_http_payload(b"HTTP/1.0 200 OK\n\nbody")
        == b"body"
    )


def test_round_trip_with_segments_across_files(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    edge_case_html = "\r\n\r\nWARC/1.1\r\n0\r\n\r\n𝒳\x00" * 300
    responses = [
        (9, large_html),
        (9, large_html),
        (3, small_html),
        (4, small_html),
        (5, None),
        (6, ""),
        (None, edge_case_html),
    ]
    responses.append((7, generate_text(0, 50_000)))
    revisits = [(1, large_html), (2, large_html), (2, large_html), (None, large_html)]
    urls = {
        page_id: "http://a.example/ü\r\n b" for page_id, _ in responses + revisits
    } | {5: None}
    pages_df = create_documents_df(
        spark,
        [(page_id, urls[page_id], html) for page_id, html in responses + revisits],
        PAGES_SCHEMA,
    )
    output_dir = str(tmp_path / "my archives")
    assert (
        WarcWriter(chunk_bytes=333, segment_bytes=700, file_bytes=40_000)
        .write(pages_df, output_dir)
        .count()
        > 8
    )

    expected = []
    for rows, record_type, original_page_id in (
        (responses, "response", None),
        (revisits, "revisit", 9),
    ):
        for page_id, html in rows:
            payload = (html or "").encode()
            url = "about:blank" if page_id == 5 else "http://a.example/%C3%BC%0D%0A%20b"
            digest = hashlib.sha1(payload).hexdigest()
            expected.append(
                (
                    page_id,
                    url,
                    record_type,
                    digest,
                    payload,
                    len(payload),
                    None,
                    original_page_id,
                )
            )
    assert_same_rows(read_warc(spark, output_dir).collect(), expected)


def test_reads_external_archives_with_out_of_order_missing_and_corrupt_records(
    spark, tmp_path
):
    complete, with_gap, unfinished, orphan = map(
        segments, ("whole", "gap", "unfinished", "orphan")
    )
    wrong_length = segments("wrong", total=5)
    digest = hashlib.sha1(b"hello big world!").hexdigest()
    (tmp_path / "a b+c.warc").write_bytes(
        b"".join(
            [
                complete[2],
                with_gap[0],
                with_gap[2],
                *unfinished[:2],
                *orphan[1:],
                complete[1],
            ]
        )
    )
    unsegmented_records = [
        make_warc_record("request", b"GET / HTTP/1.1\r\n\r\n"),
        make_warc_record("response", HTTP_RESPONSE[:-20], Target_URI="cut"),
        make_warc_record(
            "response",
            HTTP_RESPONSE,
            Target_URI="forged",
            Payload_Digest="sha1:" + "0" * 40,
        ),
        make_warc_record(
            "response",
            HTTP_RESPONSE,
            Target_URI="framed",
            Payload_Digest="sha1:" + hashlib.sha1(CHUNKED_BODY).hexdigest(),
        ),
        make_warc_record(
            "revisit", b"", Target_URI="lost", Payload_Digest="sha1:" + "A" * 32
        ),
        make_warc_record(
            "revisit", b"", Target_URI="again", Payload_Digest=f"sha1:{digest}"
        ),
    ]
    members = [
        complete[1],
        complete[0],
        *wrong_length,
        *unsegmented_records,
        make_warc_record("resource", generate_text(0, 5000).encode()),
    ]
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, members))[:-50])

    results_by_url = {
        row.url: row.problem or bytes(row.payload)
        for row in read_warc(spark, str(tmp_path)).collect()
    }
    assert "end-of-stream" in results_by_url.pop(f"file:{tmp_path}/b.warc.gz")
    assert results_by_url == {
        "whole": b"hello big world!",
        "again": b"hello big world!",
        "framed": b"hello big world!",
        "gap": "missing segment",
        "unfinished": "missing segment",
        None: "missing segment",
        "wrong": "wrong total length",
        "cut": "broken chunked framing",
        "forged": "wrong payload digest",
        "lost": "missing original",
    }


@pytest.mark.parametrize(
    "suffix, pack", [(".warc", bytes), (".warc.gz", gzip.compress)]
)
def test_oversized_content_length_does_not_affect_preceding_records(
    spark, tmp_path, suffix, pack
):
    corrupt_record = (
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\nshort" % 2**62
    )
    (tmp_path / f"a{suffix}").write_bytes(
        pack(make_warc_record("resource", b"sound") + corrupt_record)
    )
    result_df = read_warc(spark, str(tmp_path)).select(
        "record_type", "payload", "problem"
    )
    assert_same_rows(
        result_df.collect(),
        [("resource", b"sound", None), ("unreadable", None, "record cut short")],
    )


def test_empty_table(spark, tmp_path):
    output_dir = str(tmp_path / "archives")
    WarcWriter().write(create_documents_df(spark, [], PAGES_SCHEMA), output_dir)
    assert read_warc(spark, output_dir).collect() == []


def test_archived_pages_report_matches_sql(spark, medium_dir):
    assert_matches_sql(
        queries.archived_pages(spark, medium_dir),
        queries.ARCHIVED_PAGES_SQL,
        medium_dir,
    )
