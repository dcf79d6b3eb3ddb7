"""Tests for WARC archiving. All pages, URLs and corrupt files are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from doorstep.llm.tables import TABLE_SCHEMAS
from doorstep.llm.warc import Archive, summarize_payloads, read_warc, write_warc
from tests.llm.corpus import table, with_conflicting_columns

DATE = "2025-01-31T12:00:00Z"
RECORDS_SCHEMA = "header binary, payload binary"
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (5, "http://example.com/copy", "<p>é</p>"),
    (2, "http://example.com/first", "<p>é</p>"),
    (2, "http://example.com/first", "<p>é</p>"),
    (None, "http://example.com/no-id", "<p>é</p>"),
    (3, None, None),
    (4, "http://example.com/a b\r\nWARC-Page-ID: 9", ""),
    (6, "http://example.com/Å…", FAKE_WARC_HEADER),
    (7, "", "long " * 300_000),
    *[
        (page_id, f"http://example.com/{page_id}", FAKE_WARC_HEADER)
        for page_id in range(10, 40)
    ],
]


def make_resource_record(payload: bytes) -> tuple[bytes, bytes]:
    return (
        b"WARC/1.0\r\nwarc-type:  resource\r\ncontent-length: %d\r\n\r\n"
        % len(payload),
        payload,
    )


@pytest.mark.parametrize("revisit_bytes", [0, 20])
def test_pages_round_trip_through_warc_files(spark, tmp_path, revisit_bytes):
    pages_df = with_conflicting_columns(
        table(spark, PAGES, TABLE_SCHEMAS["pages"]), "payload", "address", "size"
    )
    archive = Archive(spark, str(tmp_path / "archive")).write_pages(
        pages_df, DATE, revisit_bytes
    )
    records_df = read_warc(archive.export(str(tmp_path / "warc")))
    actual = summarize_payloads(records_df).collect()

    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in PAGES
            if (other_html or "") == (html or "") and other_id is not None
        )
        is_revisit = (
            page_id not in (None, canonical_id) and len(payload) >= revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert Counter(row[:5] for row in actual) == Counter(expected)
    assert {"about:blank", "http://example.com/Å…"} < {row.url for row in actual}
    stored_payloads = pq.read_table(tmp_path / "archive/payloads")[
        "payload"
    ].to_pylist()
    assert sorted(stored_payloads) == sorted(
        {html.encode() for _, _, html in PAGES if html}
    )


def test_records_round_trip_byte_for_byte(spark, tmp_path):
    records = [
        make_resource_record(bytes(range(256))),
        make_resource_record(b""),
        *[make_resource_record(b"\r\n\r\nsame")] * 3,
    ]
    (tmp_path / "in.warc").write_bytes(
        b"".join(b"".join(record) + b"\r\n\r\n" for record in records)
    )
    paths_df = table(spark, [((tmp_path / "in.warc").as_uri(),)], "path string")
    restored_df = (
        Archive(spark, str(tmp_path / "archive"))
        .write_records(read_warc(paths_df))
        .records()
    )
    assert sorted(map(tuple, restored_df.collect())) == sorted(records)
    assert (
        sum(
            row.n_records
            for row in write_warc(restored_df, str(tmp_path / "out")).collect()
        )
        == 5
    )
    written_bytes = gzip.decompress(
        b"".join(path.read_bytes() for path in tmp_path.glob("out/*.gz"))
    )
    original_bytes = (tmp_path / "in.warc").read_bytes()
    assert sorted(written_bytes.split(b"WARC/")) == sorted(
        original_bytes.split(b"WARC/")
    )


def test_corrupt_payload_raises(spark, tmp_path):
    content_hashes = [hashlib.sha256(b"original").digest()]
    pq.write_table(
        pa.table({"header": [b"WARC/1.1"], "address": content_hashes}),
        tmp_path / "headers",
    )
    pq.write_table(
        pa.table({"address": content_hashes, "payload": [b"altered"]}),
        tmp_path / "payloads",
    )
    with pytest.raises(Exception, match="Lost or altered payload"):
        Archive(spark, str(tmp_path)).records().collect()


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"".join(make_resource_record(b"payload"))[:-2])
    with pytest.raises(Exception, match="truncated"):
        read_warc(
            table(spark, [((tmp_path / "cut.warc").as_uri(),)], "path string")
        ).collect()


def test_empty_input_writes_no_warc_files(spark, tmp_path):
    archive = Archive(spark, str(tmp_path)).write_pages(
        table(spark, [], TABLE_SCHEMAS["pages"]), DATE
    )
    paths_df = write_warc(archive.records(), str(tmp_path / "warc"))
    assert paths_df.collect() == summarize_payloads(read_warc(paths_df)).collect() == []
