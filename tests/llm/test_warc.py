"""Tests that WARC archives round-trip correctly regardless of input split size."""

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.errors import PythonException

from tests.compare import assert_rows_equal
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from yieldlab.llm.warc import _read_split, read_archives, write_archives

# Synthetic pages: (page_id, url, html, ID of the original page if this one is a revisit).
PAGES = [
    (1, "http://a/1", "<p>é</p>", 3),
    (2, "http://a/2\r\nWARC-Type: forged", "<p>é</p>", 3),
    (3, None, "<p>é</p>", None),
    (3, None, "<p>é</p>", None),
    (None, "http://a/", "<p>é</p>", 3),
    (4, "http://a/4", None, 5),
    (5, "http://a/5", "", None),
    (None, "http://a/ü", "x\r\n\r\nWARC/1.1\r\n\r\n", None),
    (6, "http://a/6", generate_text(1, 60_000), None),
]


def make_pages_df(spark, rows):
    pages = table(
        spark, [row[:3] for row in rows], "page_id long, url string, html string"
    )
    return with_conflicting_columns(pages, "payload", "content", "original")


def make_gzip_member(payload, level=6):
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


def read_payloads_by_split(path, split_bytes):
    size = path.stat().st_size
    return [
        payload
        for start in range(0, size, split_bytes)
        for batch in _read_split(
            path.as_uri(), size, start, min(start + split_bytes, size)
        )
        for payload in batch["payload"].to_pylist()
    ]


def test_pages_round_trip(spark, tmp_path):
    archive_dir = str(tmp_path / "my archives")
    files = write_archives(make_pages_df(spark, PAGES), archive_dir)
    assert sum(file.records for file in files.collect()) == len(PAGES)
    records = read_archives(spark, archive_dir, split_bytes=30_000).collect()

    def expected_row(page_id, _, html, ref_id):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, body = ("revisit", b"") if ref_id else ("response", payload)
        return (
            page_id and str(page_id),
            record_type,
            f"sha1:{digest}",
            ref_id and str(ref_id),
            body,
        )

    header_names = "page-id", "warc-type", "warc-payload-digest", "refers-to-page-id"
    actual = [
        (*map(record.headers.get, header_names), record.payload) for record in records
    ]
    assert_rows_equal(actual, [expected_row(*page) for page in PAGES])
    references = {record.headers.get("warc-refers-to") for record in records}
    assert references - {record.headers["warc-record-id"] for record in records} == {
        None
    }
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, PAGES), archive_dir)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    write_archives(
        make_pages_df(spark, PAGES[:7]), str(tmp_path / "out"), min_revisit_bytes=1
    )
    revisits = read_archives(spark, str(tmp_path / "out")).filter(
        "headers['warc-type'] = 'revisit'"
    )
    assert revisits.count() == 3


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), str(tmp_path / "out")).isEmpty()
    assert read_archives(spark, str(tmp_path / "out")).isEmpty()


@pytest.mark.parametrize("split_bytes", [1, 7, 100, 10**6])
def test_splits_read_each_record_once_without_parsing_nested_archives(
    tmp_path, split_bytes
):
    nested = make_gzip_member(b"inner") * 3
    payloads = [b"", b"\x1f\x8b\x08 no member", nested, b"last"]
    path = tmp_path / "a.warc.gz"
    path.write_bytes(
        b"".join(make_gzip_member(payload, level=0) for payload in payloads)
    )
    assert nested in path.read_bytes()
    assert read_payloads_by_split(path, split_bytes) == payloads


@pytest.mark.parametrize("damaged", [0, 3, 30, 59])
def test_detects_corrupt_member_at_any_position(tmp_path, damaged):
    members = [
        make_gzip_member(random.Random(seed).randbytes(3000)) for seed in range(60)
    ]
    # Truncate one gzip member to simulate corruption.
    members[damaged] = members[damaged][:-20]
    path = tmp_path / "a.warc.gz"
    path.write_bytes(b"".join(members))
    with pytest.raises(ValueError, match="damaged"):
        read_payloads_by_split(path, 5000)


def test_read_archives_raises_on_corrupt_file(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        make_gzip_member(b"whole") + make_gzip_member(b"cut off")[:-3]
    )
    with pytest.raises(PythonException, match="damaged"):
        read_archives(spark, str(tmp_path)).collect()
