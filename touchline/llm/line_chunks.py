"""Deduplicate sequences of lines across a corpus using content-defined chunking.

Texts are split into chunks at the local minima of a rolling hash over their line hashes. Boundaries
depend only on nearby lines, so a passage is split the same way wherever it appears. Chunks are
matched first. Short passages and the ends of long ones don't align with chunk boundaries, so text
not covered by a duplicate chunk is then matched in sliding *windows* of the minimum chunk length.
Only hashes are aggregated; texts are shuffled only if they contain a duplicate hash.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from touchline.llm.batches import map_text_slices, text_slices
from touchline.llm.columns import document_key, text_bytes, with_struct_fields
from touchline.operators.groups import GroupSizes, compute_group_sizes, skew_join
from touchline.operators.screening import split_by_bloom_filter
from touchline.operators.selection import unique_column_name
from touchline.scratch import materialize

_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32(), "digest": pa.int64()}
_CHUNKS_TYPE = pa.list_(
    pa.struct({**_SPAN_FIELDS, "windows": pa.list_(pa.struct(_SPAN_FIELDS))})
)
_DUPLICATES_TYPE = (
    "array<struct<start int, end int, is_chunk boolean, original binary>>"
)
_COUNT_COLUMNS = (
    "removed_chunks",
    "removed_lines",
    "lines_by_chunks",
    "lines_by_windows",
)
_REWRITTEN_TYPE = pa.struct(
    {"text": pa.binary(), **dict.fromkeys(_COUNT_COLUMNS, pa.int64())}
)
# The modulus and base of the rolling hash.
_PRIME, _BASE = 2**61 - 1, 0x1B873593CC9E2D51


def _rolling_hashes(hashes: list[int], window: int) -> Iterator[int]:
    """Yield the polynomial hash of the last ``window`` line hashes at each line."""
    state = 0
    outgoing_weight = pow(_BASE, window, _PRIME)
    for incoming, outgoing in zip(hashes, [0] * window + hashes):
        state = (state * _BASE + incoming - outgoing * outgoing_weight) % _PRIME
        yield state


def _line_spans(text: bytes) -> list[tuple[int, int]]:
    """Return the byte ranges of the non-blank lines."""
    lines = text.split(b"\n")
    starts = accumulate((len(line) + 1 for line in lines), initial=0)
    return [
        (start, start + len(line)) for start, line in zip(starts, lines) if line.strip()
    ]


def _cuts(
    text: bytes, spans: list[tuple[int, int]], window: int, min_lines: int
) -> list[int]:
    """Return the starting line index of every chunk except the first."""
    hashes = list(
        _rolling_hashes([xxhash.xxh3_64_intdigest(text[a:b]) for a, b in spans], window)
    )
    radius = min_lines - 1
    return [
        line + 1
        for line in range(radius, len(spans) - min_lines)
        if min(hashes[line - radius : line])
        > hashes[line]
        <= min(hashes[line : line + min_lines])
    ]


def chunk_spans(
    text: bytes, window: int, min_lines: int, passage_words: int | None
) -> list[tuple[int, int, list[tuple[int, int]]]]:
    """Return each chunk's byte range, with the ranges of the windows that start in it.

    Blank lines never start or end a chunk and don't affect chunk boundaries.
    """
    spans = _line_spans(text)
    windows = [
        (first[0], last[1]) for first, last in zip(spans, spans[min_lines - 1 :])
    ]
    chunks = [
        (spans[start][0], spans[stop - 1][1], windows[start:stop])
        for start, stop in pairwise(
            [0, *_cuts(text, spans, window, min_lines), len(spans)]
        )
        if stop - start >= min_lines
    ]
    if passage_words is not None:
        word_counts = (
            len(text[start:end].split(None, passage_words)) for start, end in spans
        )
        chunks += [
            (*span, [])
            for span, count in zip(spans, word_counts)
            if count > passage_words
        ]
    return chunks


def _digest(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - 2**63


def _hash_chunks(spans_of, texts: pa.Array) -> pa.Array:
    def hash_spans(text: bytes) -> list[tuple]:
        return [
            (
                start,
                end,
                _digest(text[start:end]),
                [(a, b, _digest(text[a:b])) for a, b in windows],
            )
            for start, end, windows in spans_of(text)
        ]

    return pa.array([hash_spans(text) for text in texts.to_pylist()], _CHUNKS_TYPE)


def _remove_spans(text: bytes, repeats: list[dict]) -> tuple[bytes, int, int]:
    """Remove the sorted ``repeats``; return the text, merged span count and removed line count."""
    segments, position, removed_lines = [], 0, 0
    for span in repeats:
        start, end = span["start"], span["end"]
        if end > position:
            if start >= position:
                segments.append(text[position:start])
            removed_lines += text.count(b"\n", max(start, position), end) + 1
            position = end + 1
    cleaned = b"".join(segments) + text[position:]
    return (
        cleaned.removesuffix(b"\n") if position > len(text) else cleaned,
        len(segments),
        removed_lines,
    )


def _remove_verified_duplicates(
    text: bytes, repeats: list[dict] | None
) -> tuple[bytes, int, int, int, int]:
    """Remove spans that equal their originals; return the text and ``_COUNT_COLUMNS`` values."""
    verified = [
        span
        for span in repeats or ()
        if text[span["start"] : span["end"]] == span["original"]
    ]
    verified.sort(key=lambda span: (span["start"], -span["end"]))
    cleaned, removed_chunks, removed_lines = _remove_spans(text, verified)
    *_, lines_by_chunks = _remove_spans(
        text, [span for span in verified if span["is_chunk"]]
    )
    return (
        cleaned,
        removed_chunks,
        removed_lines,
        lines_by_chunks,
        removed_lines - lines_by_chunks,
    )


def _rewrite(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, repeats in batches:
        for part in text_slices(texts):
            rows = map(
                _remove_verified_duplicates,
                texts[part].to_pylist(),
                repeats[part].to_pylist(),
            )
            yield pa.array(list(rows), _REWRITTEN_TYPE)


def _with_first_occurrence(spans: DataFrame, how: str) -> DataFrame:
    """Add ``first``, the location of the earliest span with the same hash, to duplicate spans.

    A span overlapping its first occurrence is not a duplicate, so that occurrence stays intact.
    """
    location = struct("key", "start", "end")
    first_spans = materialize(
        spans.groupBy("digest")
        .agg(F.min(location).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    sizes = GroupSizes.of(
        spans.sparkSession, spans.count(), first_spans.agg(F.max("copies")).first()[0]
    )
    joined = skew_join(spans, first_spans.drop("copies"), ["digest"], how, sizes)
    is_duplicate = expr("key != first.key OR start > first.end")
    return joined.withColumn("first", when(is_duplicate, col("first")))


def _find_duplicate_spans(
    texts: DataFrame, chunks: DataFrame, sizes: GroupSizes
) -> DataFrame:
    """Collect each ``key``'s chunks and windows whose hash occurs earlier, with original bytes."""
    chunks = materialize(_with_first_occurrence(chunks, "left"))
    uncovered = expr("filter(windows, window -> first IS NULL OR window.end > end)")
    windows = _with_first_occurrence(chunks.select("key", inline(uncovered)), "inner")
    tagged_chunks, tagged_windows = (
        spans.select(
            "key", "start", "end", "first", lit(spans is chunks).alias("is_chunk")
        )
        for spans in (chunks, windows)
    )
    duplicates = materialize(
        tagged_chunks.union(tagged_windows).where("first IS NOT NULL")
    )

    first_spans = materialize(
        duplicates.groupBy("first.key").agg(collect_set("first").alias("firsts"))
    )
    source_texts, _ = split_by_bloom_filter(texts, first_spans, "key")
    original = expr(
        "substring(text, first.start + 1, first.end - first.start) AS original"
    )
    originals = (
        skew_join(source_texts, first_spans, ["key"], "inner", sizes)
        .select("text", explode("firsts").alias("first"))
        .select("first", original)
        .distinct()
    )
    return (
        skew_join(duplicates, originals, ["first"], "inner")
        .groupBy("key")
        .agg(
            collect_set(expr("struct(start, end, is_chunk, string(original))")).alias(
                "all"
            )
        )
        .select("key", col("all").cast(_DUPLICATES_TYPE))
    )


def remove_repeated_chunks(
    docs: DataFrame,
    window: int = 2,
    min_lines: int = 2,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove from ``text`` every chunk of lines that is an exact duplicate of an earlier one.

    The rolling hash covers ``window`` lines. Chunks have at least ``min_lines`` lines and average
    ``2 * min_lines - 1``. Windows of ``min_lines`` lines not contained in a duplicate chunk are
    compared next, so a duplicate passage at least that long is fully removed regardless of context.
    A single line is removed on its own only if it has more than ``passage_words`` words. The first
    occurrence, ordered by ``doc_id`` and then position, is kept, except for any parts that
    duplicate even earlier text.

    Adds ``removed_chunks`` (overlapping chunks count as one) and ``removed_lines``, the sum of
    ``lines_by_chunks`` and ``lines_by_windows``. Existing columns with these names are overwritten;
    other columns and all rows are kept, though a text may become empty.

    Null and empty texts are unchanged, and long texts are not truncated. Null ids sort last, and
    ties on id are broken by a hash of the text. Rows with the same id and text are treated as one
    document and get the same result. Empty input returns an empty DataFrame.
    """
    if window < 1 or min_lines < 2:
        raise ValueError("window must be at least 1 and min_lines at least 2")
    chunker = partial(
        chunk_spans, window=window, min_lines=min_lines, passage_words=passage_words
    )
    texts = docs.select(document_key().alias("key"), text_bytes().alias("text"))
    chunk_array = map_text_slices(
        partial(_hash_chunks, chunker), col("text"), from_arrow_type(_CHUNKS_TYPE)
    )
    chunks = materialize(texts.select("key", inline(chunk_array)))

    sizes = compute_group_sizes(docs, ["doc_id"])
    key_col, spans_col, result_col = (
        unique_column_name(docs, name) for name in ("key", "repeats", "rewritten")
    )
    duplicates = materialize(
        _find_duplicate_spans(texts, chunks, sizes).toDF(key_col, spans_col)
    )
    candidates, unmatched = split_by_bloom_filter(
        docs.withColumn(key_col, document_key()), duplicates, key_col
    )

    rewrite_udf = arrow_udf(_rewrite, from_arrow_type(_REWRITTEN_TYPE))
    joined = skew_join(candidates, duplicates, [key_col], sizes=sizes)
    with_result = joined.withColumn(result_col, rewrite_udf(text_bytes(), spans_col))
    text = when(isnotnull("text"), col(result_col).text.cast("string"))
    rewritten = with_struct_fields(
        with_result, col(result_col).withField("text", text)
    ).drop(spans_col, result_col)
    unchanged = unmatched.withColumns(
        dict.fromkeys(_COUNT_COLUMNS, lit(0).cast("bigint"))
    )
    return unchanged.unionByName(rewritten).drop(key_col)
