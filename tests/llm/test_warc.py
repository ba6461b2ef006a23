"""Tests for WARC round trips and corruption detection. All records are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from datetime import datetime, timezone
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.helpers import assert_same_rows, create_df, collect_rows, collect_values
from tests.llm.corpus import make_prose, run_table_sql
from touchline.llm import queries, statements, warc
from touchline.llm.warc_format import read_records, serialize_record

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00\x1f\x8b żółć"


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_warc_record(
    block: bytes, *headers: str, length: int | str | None = None
) -> bytes:
    lines = [
        "WARC/1.0",
        *headers,
        f"content-length: {len(block) if length is None else length}",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def read(archive: bytes) -> list:
    return list(read_records(io.BytesIO(archive)))


@given(st.lists(st.binary(max_size=200) | st.just(RECORD_LIKE_PAYLOAD.encode() * 999)))
def test_blocks_round_trip_with_gzip_member_offsets(blocks):
    members = [serialize_record({"WARC-Type": "resource"}, block) for block in blocks]
    archive = b"".join(members)
    records = read(archive)
    assert [(record.payload, record.payload_digest) for record in records] == [
        (b, sha1(b)) for b in blocks
    ]
    assert [
        archive[record.offset : record.offset + record.length] for record in records
    ] == members


def test_reads_records_from_third_party_writers():
    digest_header = (
        f"WARC-Payload-Digest: SHA-256:{hashlib.sha256(b'gone').hexdigest()}"
    )
    folded_header = ("Content-Type: application/http;", "\tmsgtype=response")
    records = make_warc_record(
        b"HTTP/1.0 404 No\n\ngone", *folded_header, digest_header
    )
    records += make_warc_record(b"x\r\n\r\ny")
    response, non_http = read(gzip.compress(records) + gzip.compress(b""))
    assert response.headers["content-type"] == "application/http; msgtype=response"
    assert (response.http_status, response.payload_digest) == (404, sha1(b"gone"))
    assert (non_http.http_status, non_http.payload, non_http.error) == (
        None,
        b"x\r\n\r\ny",
        None,
    )


VALID_RECORD = gzip.compress(make_warc_record(b"sound"))
# Deliberately corrupted gzip members, keyed by a substring of the expected error message.
CORRUPT_RECORDS = {
    "block digest": gzip.compress(
        make_warc_record(b"ab", f"WARC-Block-Digest: sha1:{sha1(b'a')}")
    ),
    "payload digest": gzip.compress(
        make_warc_record(b"ab", f"WARC-Payload-Digest: sha1:{sha1(b'')}")
    ),
    "unknown kind": gzip.compress(
        make_warc_record(b"ab", "WARC-Block-Digest: guess:1")
    ),
    "doesn't end": gzip.compress(make_warc_record(b"abc", length=2)),
    "end at its": gzip.compress(make_warc_record(b"abc", length=10**15)),
    "no Content-Length": gzip.compress(make_warc_record(b"abc", length="-3")),
    "no WARC header": gzip.compress(b"<html>"),
    "data check": VALID_RECORD[:-8] + bytes(8),
    "header check": b"not gzip" * 5000,
}


@pytest.mark.parametrize("complaint", CORRUPT_RECORDS)
def test_reports_corrupt_record_without_affecting_adjacent_records(complaint):
    before, corrupt, after = read(
        VALID_RECORD + CORRUPT_RECORDS[complaint] + VALID_RECORD
    )
    assert before.payload == after.payload == b"sound"
    assert complaint in corrupt.error and corrupt.payload is None
    assert (corrupt.offset, corrupt.length) == (
        len(VALID_RECORD),
        len(CORRUPT_RECORDS[complaint]),
    )


def test_detects_truncation_at_any_offset():
    for prefix_length in range(1, len(VALID_RECORD)):
        intact, truncated = read(VALID_RECORD + VALID_RECORD[:prefix_length])
        assert intact.payload == b"sound" and "cut off" in truncated.error


def test_verifies_large_record_without_buffering_payload():
    archive = io.BytesIO(serialize_record({}, bytes(2**26)))
    tracemalloc.start()
    (record,) = read_records(archive, keep_payload=False)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (record.payload_bytes, record.error) == (2**26, None) and peak < 2**23


def test_edge_case_pages_round_trip_as_standard_gzip(tight_spark, tmp_path):
    cases = [
        (5, "http://a/é x\r\nWARC-Type: no", RECORD_LIKE_PAYLOAD, None),
        (None, "http://b", RECORD_LIKE_PAYLOAD, 5),
        (7, None, None, -3),
        (-3, "", "", None),
        (8, "http://c", "twice", None),
        (8, "http://c", "twice", 8),
        (9, "http://long", "long " * 2**22, None),
        *((n, "http://hot", "hot", 10 if n > 10 else None) for n in range(10, 60)),
        *((n, f"http://{n}", make_prose(n), None) for n in range(60, 150)),
    ]
    pages = create_df(
        tight_spark,
        PAGES_SCHEMA,
        random.Random(1).sample([c[:3] for c in cases], len(cases)),
    )
    colliding_cols_df = pages.selectExpr(
        "*", *(f"1 AS {name}" for name in ("size", "key", "row", "payload"))
    )
    archive_dir = tmp_path / "new archives"
    captured_at = datetime(2020, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
    warc.write_archives(
        colliding_cols_df.coalesce(2),
        archive_dir,
        archive_bytes=5000,
        captured_at=captured_at,
    )
    assert len(list(archive_dir.glob("*.warc.gz"))) > 10

    records = warc.read_archives(tight_spark, archive_dir, strict=True)
    streamed_records = warc.read_archives(tight_spark, archive_dir, max_loaded_bytes=0)
    assert_same_rows(streamed_records, records)
    assert set(collect_values(records, "date", "http_status")) == {
        ("2020-01-02T03:04:05Z", 200)
    }
    assert collect_values(records.filter("page_id IN (5, 7)"), "url", "payload") == [
        ("about:blank", None),
        ("http://a/%C3%A9%20x%0D%0AWARC-Type:%20no", RECORD_LIKE_PAYLOAD.encode()),
    ]

    actual = []
    for row in collect_rows(warc.index_pages(records)):
        archive = Path(unquote(urlparse(row["path"]).path)).read_bytes()
        record = gzip.decompress(archive[row["offset"] :][: row["length"]])
        payload = record.split(b"\r\n\r\n", 2)[2].removesuffix(b"\r\n\r\n")
        assert (row["payload_bytes"], row["payload_digest"]) == (
            len(payload),
            sha1(payload),
        )
        assert (row["record_type"] == "revisit") == (row["refers_to"] is not None)
        actual.append((row["page_id"], sha1(payload), row["refers_to"]))
    expected = [
        (page_id, sha1((html or "").encode()), refers_to)
        for page_id, _, html, refers_to in cases
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_revisits_skip_small_payloads_and_resolve_to_null_without_original(
    spark, tmp_path
):
    pages = create_df(
        spark, PAGES_SCHEMA, [(n, "u", "é" * (1 + n // 2)) for n in range(4)]
    )
    warc.write_archives(pages, tmp_path, min_revisit_bytes=4)
    records = warc.read_archives(spark, tmp_path)
    columns = ("page_id", "payload_bytes", "refers_to")
    expected = [(0, 2, None), (1, 2, None), (2, 4, None), (3, 4, 2)]
    assert collect_values(warc.index_pages(records), *columns) == expected
    assert collect_values(
        warc.index_pages(records.filter("page_id = 3")), *columns
    ) == [(3, None, None)]
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, tmp_path)


def test_corrupt_record_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(CORRUPT_RECORDS["block digest"] + VALID_RECORD)
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    errors = collect_values(warc.read_archives(spark, tmp_path), "error")
    assert errors == [None, "the block digest differs"]
    with pytest.raises(PythonException, match="a.warc.gz at byte 0"):
        warc.read_archives(spark, tmp_path, strict=True).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    warc.write_archives(create_df(spark, PAGES_SCHEMA, []), tmp_path)
    assert warc.index_pages(warc.read_archives(spark, tmp_path)).isEmpty()


def test_sample_archived_pages_match_reference_sql(spark, sample):
    expected = run_table_sql(statements.ARCHIVED_PAGES, sample, "pages")
    assert_same_rows(queries.archived_pages(spark, sample), expected)
