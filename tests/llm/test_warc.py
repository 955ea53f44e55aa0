import base64
import gzip
import hashlib

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, PAGES_SCHEMA, prose
from tests.support import to_multiset
from tieout.llm.warc import WarcLayout, read_warc, resolve_revisits, write_warc
from tieout.llm.warc_format import (
    WarcFormatError,
    extract_http_payload,
    parse_records,
    serialize_record,
)
from tieout.operators import joins

CHUNKED_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_MESSAGE = (
    CHUNKED_HEADER
    + b"5;note=1\r\nhello\r\nA\r\n, \r\nworld!\r\n0\r\nTrailer: x\r\n\r\n"
)


def build_segments(record_id, message=CHUNKED_MESSAGE, total=None):
    first_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "Content-Type": "application/http",
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": record_id,
        "WARC-Segment-Origin-ID": record_id,
    }
    last_headers = {
        "WARC-Segment-Number": 3,
        "WARC-Segment-Total-Length": total or len(message),
    }
    return [
        serialize_record(first_headers | {"WARC-Segment-Number": 1}, message[:20]),
        serialize_record(
            continuation_headers | {"WARC-Segment-Number": 2}, message[20:52]
        ),
        serialize_record(continuation_headers | last_headers, message[52:]),
    ]


def test_payloads_round_trip_with_small_segments_and_chunks(spark, table, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        prose(1, 30_000),
    ]
    pages = table(
        PAGES_SCHEMA,
        *[
            (n, f"http://a.org/{n} \r\nWARC-Type: x", text)
            for n, text in enumerate(texts)
        ],
    )
    write_warc(
        pages,
        str(tmp_path / "an archive"),
        WarcLayout(segment_bytes=100, chunk_bytes=7),
    )
    records = {
        int(row.page_id): row
        for row in read_warc(spark, str(tmp_path / "an archive")).collect()
    }
    for page_id, text in enumerate(texts):
        record, payload = records[page_id], text.encode()
        assert (record.payload, record.problem, record.record_type) == (
            payload,
            None,
            "response",
        )
        assert (
            record.declared_digest
            == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert record.url == f"http://a.org/{page_id}%20%0D%0AWARC-Type:%20x"
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    )
    record_ids = [
        headers["warc-record-id"] for headers, _ in parse_records(archive_bytes)
    ]
    assert len(set(record_ids)) == len(record_ids) > 1000


def test_large_record_is_split_across_files_of_bounded_size(spark, table, tmp_path):
    text = prose(1, 2_000)
    archive_dir = tmp_path / "archive"
    write_warc(
        table(PAGES_SCHEMA, (1, None, text)),
        str(archive_dir),
        WarcLayout(segment_bytes=1_000, segments_per_file=3),
    )
    segment_counts = [
        len(list(parse_records(file.read_bytes())))
        for file in archive_dir.glob("*.warc.gz")
    ]
    assert len(segment_counts) > 3 and max(segment_counts) == 3
    assert to_multiset(
        read_warc(spark, str(archive_dir)).select("problem", "payload")
    ) == to_multiset([(None, text.encode())])


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_duplicate_payloads_become_revisits_of_lowest_page_id(
    spark, table, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rows = [
        (10, "same"),
        (9, "same"),
        (None, "same"),
        (1, "twin"),
        (1, "twin"),
        (2, "twin"),
        (3, None),
        (4, ""),
    ]
    write_warc(
        table(PAGES_SCHEMA, *[(n, None, html) for n, html in rows]),
        str(tmp_path / "a"),
        WarcLayout(1),
    )
    records = resolve_revisits(
        read_warc(spark, str(tmp_path / "a")), "page_id", "record_id"
    ).collect()
    assert to_multiset(
        (r.page_id, r.record_type, r.original and r.original.page_id) for r in records
    ) == to_multiset(
        [("10", "revisit", "9"), (None, "revisit", "9"), ("2", "revisit", "1")]
        + [(page_id, "response", None) for page_id in "91134"]
    )
    assert all(
        r.refers_to_record == r.original.record_id
        for r in records
        if r.page_id in ("10", None)
    )


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    # These archives are synthetic and intentionally corrupted.
    valid, missing_middle, missing_last, missing_first = (
        build_segments(name) for name in ("sound", "gapped", "unended", "headless")
    )
    metadata_record = serialize_record(
        {"WARC-Type": "metadata", "WARC-Record-ID": "note"}, b"plain"
    )
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [
                valid[2],
                missing_middle[0],
                missing_middle[2],
                valid[0],
                *missing_last[:2],
                *missing_first[1:],
            ]
        )
    )
    members = [
        valid[1],
        valid[1],
        *build_segments("short", total=999),
        *build_segments("framing", CHUNKED_MESSAGE.replace(b"A\r", b"9\r")),
    ]
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    (tmp_path / "c.warc").write_bytes(metadata_record + metadata_record[:-6])
    assert to_multiset(
        read_warc(spark, str(tmp_path)).select("record_id", "problem", "payload")
    ) == to_multiset(
        [
            ("sound", None, b"hello, \r\nworld!"),
            ("note", None, b"plain"),
            *[
                (name, "missing_segment", None)
                for name in ("gapped", "unended", "headless")
            ],
            ("short", "wrong_length", None),
            ("framing", "bad_chunks", None),
            (None, "unreadable_archive", None),
        ]
    )


@pytest.mark.parametrize(
    "body",
    [b"", b"5\r\nab", b"zz\r\nab\r\n0\r\n\r\n", b"2\r\nab\r\n", b"f" * 40 + b"\r\n"],
)
def test_malformed_chunked_encoding_raises_format_error(body):
    with pytest.raises(WarcFormatError):
        extract_http_payload(CHUNKED_HEADER + body)


def test_non_chunked_body_is_returned_unchanged():
    body = b"Transfer-Encoding: chunked\r\n\r\n"
    assert extract_http_payload(b"HTTP/1.0 200 OK\n\n" + body) == body
