"""Write web pages to WARC archives and read WARC archives into DataFrames.

Each record is a separate gzip member, so readers can seek to any record's offset and a corrupt
record does not affect the others. Archives are read in parallel, each sequentially by one task.
"""

import hashlib
import io
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from touchline import filesystem
from touchline.llm.batches import text_slices
from touchline.llm.columns import sanitize_text
from touchline.llm.warc_format import (
    CorruptRecordError,
    base32,
    gzip_member,
    read_records,
    serialize_record,
)
from touchline.operators.groups import lookup, top_n_per_group
from touchline.operators.screening import split_by_bloom_filter
from touchline.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Maps output column names to the WARC headers they are extracted from.
_NAMED_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "page-id",
}
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_status": pa.int32(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)
_BATCH_BYTES, _BATCH_ROWS = 2**22, 2000


def _target_uri(url: str | None) -> str:
    return quote(url, string.punctuation) if url else "about:blank"


def _record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _serialize_page(page: dict, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record if it has an ``original``."""
    original = page["original"]
    record_type = "revisit" if original else "response"
    digest = base32(
        page["sha1"] if original else hashlib.sha1(page["payload"]).digest()
    )
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(
            record_type, page["page_id"], page["url"], digest, date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id("response", *original.values(), digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return serialize_record(
        headers, _HTTP_HEADER_TEMPLATE % page["size"] + page["payload"]
    )


def _member_to_line(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which Spark writes back as the line separator.

    This is the most significant byte of the uncompressed size. For records of 16 MB or more it is
    non-zero, so an empty member is appended to supply the trailing zero.
    """
    return (member + gzip_member(b"") if member[-1] else member)[:-1]


def _lines(
    date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bytes_written = 0
    for batch in batches:
        for batch_slice in text_slices(batch["payload"]):
            lines = []
            for page in batch[batch_slice].to_pylist():
                line = _member_to_line(_serialize_page(page, date))
                lines.append({"archive": bytes_written // archive_bytes, "line": line})
                bytes_written += len(line) + 1
            yield pa.RecordBatch.from_pylist(lines)


def _write_lines(lines: DataFrame, output_dir: str) -> None:
    """Write through Spark, which commits only one attempt per task, then rename the part files."""
    writer = lines.withColumn("line", col("line").cast("string")).write.partitionBy(
        "archive"
    )
    writer.text(f"{output_dir}/_parts", compression="none", lineSep="\0")
    file_system, pattern = filesystem.resolve_hadoop_path(
        lines.sparkSession, f"{output_dir}/_parts/*/part-*"
    )
    for index, part_file in enumerate(file_system.globStatus(pattern)):
        _, target = filesystem.resolve_hadoop_path(
            lines.sparkSession, f"{output_dir}/{index:08d}.warc.gz"
        )
        if not file_system.rename(part_file.getPath(), target):
            raise OSError(f"{target} could not be written")
    filesystem.write_text(lines.sparkSession, f"{output_dir}/_SUCCESS", "")


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Deduplicate payloads, converting each page to a response row or a revisit row.

    A revisit has an empty ``payload`` and carries ``sha1`` and ``original`` instead. Payloads are
    compared by SHA-256. Only candidate duplicates are shuffled, and only one copy of each per input
    partition.
    """
    order_by = [isnull("page_id"), "page_id", "url"]
    is_eligible = col("size") >= min_revisit_bytes
    hashed_pages = pages.withColumns(
        {"hint": when(is_eligible, xxhash64("payload")), "key": sha2("payload", 256)}
    )
    sha1 = unhex(F.sha1("payload")).alias("sha1")
    digest_index = materialize(
        hashed_pages.where(is_eligible)
        .select("page_id", "url", "size", "hint", "key", sha1)
        .withColumn("row", monotonically_increasing_id())
    )
    originals = materialize(
        digest_index.groupBy("key", "hint")
        .agg(F.min(struct(*order_by, "row")).alias("first"), count("*").alias("copies"))
        .where("copies > 1")
    )
    n_duplicate_groups = originals.count()
    original = struct("first.page_id", "first.url").alias("original")
    revisits = (
        lookup(
            digest_index, originals.drop("hint"), ["key"], "inner", n_duplicate_groups
        )
        .where("row != first.row")
        .select("page_id", "url", "size", "sha1", original, lit(b"").alias("payload"))
    )
    if n_duplicate_groups:
        candidates, non_candidates = split_by_bloom_filter(
            hashed_pages.where(is_eligible), originals, "hint"
        )
        responses = (
            top_n_per_group(candidates, ["key"], order_by, 1)
            .unionByName(non_candidates)
            .select(pages.columns)
        )
        pages = (
            responses.unionByName(pages.where(~is_eligible))
            if min_revisit_bytes
            else responses
        )
    return pages.unionByName(revisits, allowMissingColumns=True)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**25,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per ``page_id``, ``url``, ``html`` row to a new directory on shared storage.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id is written as a response and the others as revisits
    that refer to it. Files are named ``<number>.warc.gz`` and hold up to roughly ``archive_bytes``.
    ``captured_at`` sets the record timestamp and defaults to the current time.

    Null HTML is treated as empty, and long HTML is never truncated. A null or empty URL becomes
    ``about:blank``, and characters not allowed in a header are percent-encoded. Null ids sort last
    and ties are broken by URL; among duplicate rows, one becomes the response. Other columns are
    ignored, and empty input gives a directory with no archives.
    """
    output_dir = str(output_dir).rstrip("/")
    if filesystem.list_names(pages.sparkSession, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    timestamp = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    normalized_pages = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    records = _plan_records(
        normalized_pages.withColumn("size", length("payload")), min_revisit_bytes
    )
    serialize = partial(_lines, f"{timestamp:%Y-%m-%dT%H:%M:%SZ}", archive_bytes)
    _write_lines(
        records.mapInArrow(serialize, "archive bigint, line binary"), output_dir
    )


def _open_archive(path: str, content: pa.BinaryScalar) -> io.BufferedReader:
    if content.is_valid:
        return io.BufferedReader(pa.BufferReader(content.as_buffer()), _BATCH_BYTES)
    file_system, file_path = pyarrow.fs.FileSystem.from_uri(
        path.replace("s3a://", "s3://", 1)
    )
    return io.BufferedReader(file_system.open_input_file(file_path), _BATCH_BYTES)


def _read_record_batches(
    payloads: bool, strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with _open_archive(path, content) as source:
                for record in read_records(source, payloads):
                    if strict and record.error:
                        raise CorruptRecordError(
                            f"{path} at byte {record.offset}: {record.error}"
                        )
                    rows.append({"path": path, **vars(record)})
                    buffered_bytes += len(record.payload or b"")
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _header(name: str) -> Column:
    return try_element_at("headers", lit(name))


def read_archives(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    strict: bool = False,
    max_loaded_bytes: int = 2**26,
) -> DataFrame:
    """Recursively read ``*.warc.gz`` files under ``path``, one row per record, without a shuffle.

    Returns the record's ``path``, ``offset`` and compressed ``length``; its ``headers`` keyed by
    lowercase name, with ``record_type``, ``record_id``, ``url``, ``date`` and ``page_id`` extracted
    from them; ``http_status``; and the ``payload`` excluding any HTTP headers, with its size as
    ``payload_bytes`` and its base32 SHA-1 as ``payload_digest``. The three payload columns are null
    for revisits. If ``payloads`` is false, payloads are verified and measured but not returned.

    A record that is truncated, malformed or does not match a declared digest has an ``error`` and
    no payload; if ``strict`` is true, it fails the job instead. Empty files produce no rows.

    Files of up to ``max_loaded_bytes`` are loaded by Spark from any file system it supports. Larger
    files are streamed within the task and must be on a file system that PyArrow can access.
    """
    reader = spark.read.format("binaryFile")
    files = reader.load(str(path), pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    is_small = col("length") <= max_loaded_bytes
    uri = col("_metadata.file_path").alias("path")
    sources = files.where(is_small).select(uri, "content")
    sources = sources.unionByName(
        files.where(~is_small).select(uri), allowMissingColumns=True
    )
    records = sources.mapInArrow(
        partial(_read_record_batches, payloads, strict),
        from_arrow_schema(_RECORD_SCHEMA),
    )
    with_header_columns = records.withColumns(
        {name: _header(key) for name, key in _NAMED_HEADERS.items()}
    )
    return with_header_columns.withColumn("page_id", col("page_id").try_cast("bigint"))


def index_pages(records: DataFrame) -> DataFrame:
    """Index the valid responses and revisits from ``read_archives`` with their payload locations.

    Returns ``page_id``, ``url`` and ``record_type``; the full payload's ``payload_bytes`` and
    ``payload_digest``; and the ``path``, ``offset`` and ``length`` of the record that stores it. A
    revisit resolves to the response with the referenced record id and digest, and ``refers_to`` is
    that response's page id. These six columns are null if no response matches. If several match,
    the first by path and offset is used.
    """
    payload_cols = ["payload_bytes", "payload_digest", "path", "offset", "length"]
    is_revisit = col("record_type") == "revisit"
    response_id = when(is_revisit, _header("warc-refers-to")).otherwise(
        col("record_id")
    )
    join_key = concat_ws(" ", response_id, upper(_header("warc-payload-digest"))).alias(
        "link"
    )
    valid_records = records.where(
        "error IS NULL AND record_type IN ('response', 'revisit')"
    )
    pages = materialize(
        valid_records.select("page_id", "url", "record_type", join_key, *payload_cols)
    )
    responses = pages.where(~is_revisit)
    revisits = pages.where(is_revisit).drop(*payload_cols)
    referenced_responses = lookup(
        responses, revisits.select("link").distinct(), ["link"], "semi"
    )
    originals = top_n_per_group(
        referenced_responses, ["link"], ["path", "offset"], 1
    ).selectExpr("link", "page_id AS refers_to", *payload_cols)
    resolved_revisits = lookup(revisits, originals, ["link"])
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "link"
    )
