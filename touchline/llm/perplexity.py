"""Quality filtering by perplexity under interpolated modified Kneser-Ney n-gram models.

There is one model per language, estimated as in Chen and Goodman, 1998. The model is stored as a
table and is never broadcast: documents are grouped into blocks, each block's distinct n-grams are
joined to the table, and the block is scored from the matching rows.

The symbols are UTF-8 bytes, so no tokenizer or vocabulary is needed, and n-grams repeat so often
within a block that the join shuffles far less data than the text. An n-gram is encoded losslessly
as a bigint: a 1 followed by its bytes. Shifting the last byte out gives its context, and the empty
context is 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from touchline.llm.batches import lengths_to_offsets, slice_by_size, text_slices
from touchline.llm.columns import text_bytes
from touchline.operators.groups import lookup
from touchline.scratch import materialize

# Start and end markers for every text. These bytes never occur in UTF-8.
_BEGIN, _END = b"\xff", b"\xfe"
_SYMBOLS = 256
# Discounts for counts of 1, 2 and 3+, used when the data is too sparse to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_MIN_BLOCK_BYTES = 2**18
# Maximum number of n-grams per chunk of a single text.
_STRETCH_GRAMS = 2**20
# Bits per byte are rounded to this many decimals to bound the size of each language's histogram.
_DECIMALS = 4


@dataclass(frozen=True)
class KneserNey:
    """Kneser-Ney models for all languages.

    ``table`` has one row per ``language`` hash and ``gram``. ``share`` is the n-gram's discounted
    count divided by its context's total, and ``backoff`` is its backoff weight as a context.
    """

    table: DataFrame
    order: int


def _language_key() -> Column:
    return xxhash64(col("lang").cast("string"), isnull("lang")).alias("language")


def _iter_ngrams(
    texts: list[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of the n-grams ending at each byte of each text, including its end marker.

    Long texts are split into chunks that overlap by the context length. Each batch covers about a
    megabyte of chunks and holds the n-grams, each chunk's text index, and its n-gram offset.
    """
    text_indices, chunks = [], []
    for text_index, text in enumerate(texts):
        padded = memoryview(_BEGIN * (order - 1) + text + _END)
        for start in range(0, len(text) + 1, _STRETCH_GRAMS):
            text_indices.append(text_index)
            chunks.append(padded[start : start + _STRETCH_GRAMS + order - 1])
    sizes = np.array([len(chunk) for chunk in chunks])
    for batch_slice in slice_by_size(sizes):
        buffer = b"".join([*chunks[batch_slice], bytes(8)])
        byte_windows = np.ndarray(len(buffer) - 8, ">u8", buffer, strides=1)
        ngrams = (byte_windows >> np.uint64(64 - 8 * order)).view(
            np.int64
        ) | 1 << 8 * order
        cross_chunk_indices = lengths_to_offsets(sizes[batch_slice])[
            1:, None
        ] - np.arange(1, order)
        offsets = lengths_to_offsets(sizes[batch_slice] - order + 1)[:-1]
        yield np.delete(ngrams, cross_chunk_indices.ravel()), np.array(
            text_indices[batch_slice]
        ), offsets


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & (256**length - 1) | 256**length


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            texts = batch["text"].filter(languages == language)
            counts = pd.Series(dtype=np.int64)
            for batch_slice in text_slices(texts):
                for ngrams, *_ in _iter_ngrams(texts[batch_slice].to_pylist(), order):
                    partial_counts = pd.Series(ngrams).value_counts(sort=False)
                    counts = (
                        pd.concat([counts, partial_counts])
                        .groupby(level=0, sort=False)
                        .sum()
                    )
            columns = [
                np.full(len(counts), language),
                counts.index.to_numpy(),
                counts.to_numpy(),
            ]
            yield pa.record_batch(columns, ["language", "gram", "count"])


def _with_continuation_counts(counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (distinct preceding bytes)."""

    def suffix(length: int) -> Column:
        return col("gram").bitwiseAND(256**length - 1).bitwiseOR(256**length)

    extensions = (
        struct(
            lit(n).alias("length"),
            suffix(n).alias("gram"),
            suffix(n + 1).alias("longer"),
        )
        for n in range(1, order)
    )
    distinct_extensions = counts.select(
        "language", inline(array(*extensions))
    ).distinct()
    continuation_counts = distinct_extensions.groupBy(
        "language", "length", "gram"
    ).count()
    return counts.withColumn("length", lit(order)).unionByName(continuation_counts)


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the three discounts per language and n-gram length from the counts of counts."""
    n = {count: count_if(col("count") == count) for count in (1, 2, 3, 4)}
    discounts = []
    for count, fallback in enumerate(_FALLBACK_DISCOUNTS, 1):
        base = try_divide(n[1], n[1] + 2 * n[2])
        estimate = count - (count + 1) * base * try_divide(n[count + 1], n[count])
        discounts.append(
            when((estimate > 0) & (estimate < count), estimate).otherwise(fallback)
        )
    return counts.groupBy("language", "length").agg(
        array(*discounts).alias("discounts")
    )


def fit_kneser_ney(reference_docs: DataFrame, order: int = 5) -> KneserNey:
    """Fit one model per ``lang`` on every n-gram in the ``text`` of ``reference_docs``.

    Null is treated as its own language, and null text as empty. Duplicate rows are all counted.
    """
    if not 2 <= order <= 7:
        raise ValueError("order must be from 2 to 7")
    highest_order_counts = materialize(
        reference_docs.select(_language_key(), text_bytes().alias("text"))
        .mapInArrow(
            partial(_count_ngrams, order), "language bigint, gram bigint, count bigint"
        )
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
    )
    counts = materialize(_with_continuation_counts(highest_order_counts, order))

    # collect_list is bounded: even a frequent context is followed by at most 256 distinct bytes.
    contexts = (
        lookup(counts, _estimate_discounts(counts), ["language", "length"])
        .withColumn("discount", expr("discounts[int(least(count, 3)) - 1]"))
        .groupBy("language", shiftright("gram", 8).alias("context"))
        .agg(
            expr("sum(count) AS total"),
            expr("sum(discount) / sum(count) AS backoff"),
            expr("collect_list(struct(gram, count - discount AS rest)) AS followers"),
        )
    )
    entries_expr = """inline(array_append(
        transform(followers, one -> struct(one.gram, one.rest / total AS share, 1d AS backoff)),
        struct(context AS gram, 0d AS share, backoff)))"""
    table = (
        contexts.selectExpr("language", entries_expr)
        .groupBy("language", "gram")
        .agg(F.max("share").alias("share"), F.min("backoff").alias("backoff"))
    )
    return KneserNey(materialize(table), order)


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts before the shuffle and collapse duplicate rows, which share a block."""
    compressor = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        for batch_slice in text_slices(batch["text"]):
            table = pa.table(batch[batch_slice])
            compressed = pa.array(
                map(compressor.compress, table["text"].to_pylist()), pa.binary()
            )
            table = table.drop_columns("text").append_column("packed", compressed)
            grouped = table.group_by(table.column_names, use_threads=False)
            deduplicated = grouped.aggregate([([], "count_all")])
            yield from deduplicated.rename_columns({"count_all": "copies"}).to_batches()


def _partition_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition each language's documents into a number of blocks proportional to its size.

    The partition count scales with the total text size, so the data per task doesn't grow with the
    corpus.
    """
    texts = docs.select(
        "doc_id",
        col("lang").cast("string"),
        _language_key(),
        text_bytes().alias("text"),
    )
    sizes = materialize(
        texts.groupBy("language").agg(F.sum(F.length("text") + 100).alias("bytes"))
    )
    n_languages, total_bytes = sizes.agg(F.count("*"), F.sum("bytes")).first()
    # Smaller blocks deduplicate fewer n-grams, so shrink them only enough to use idle cores.
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    target_bytes = min(
        block_bytes, max((total_bytes or 0) // parallelism, _MIN_BLOCK_BYTES)
    )
    block_id = pmod(xxhash64("doc_id", "text"), ceil(col("bytes") / target_bytes))
    n_bytes = F.length("text").alias("n_bytes")
    with_block_ids = lookup(texts, sizes, ["language"], table_rows=n_languages).select(
        "language", block_id.alias("block"), "doc_id", "lang", n_bytes, "text"
    )
    compressed = with_block_ids.mapInArrow(
        _compress_texts,
        f"{with_block_ids.drop('text').schema.toDDL()}, packed binary, copies bigint",
    )
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return compressed.repartition(
        max(shuffle_partitions, (total_bytes or 0) // target_bytes), "language", "block"
    )


def _iter_block_ngrams(
    block: pa.Table, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run ``_iter_ngrams`` over a block's rows, decompressing one slice at a time."""
    decompressor = zstandard.ZstdDecompressor()
    for batch_slice in slice_by_size(block["n_bytes"].to_numpy().astype(np.int64) + 1):
        texts = [
            decompressor.decompress(compressed)
            for compressed in block["packed"][batch_slice].to_pylist()
        ]
        for ngrams, text_indices, offsets in _iter_ngrams(texts, order):
            yield ngrams, text_indices + batch_slice.start, offsets


def _ngram_lookup_keys(order: int, block: pa.Table) -> pa.Table:
    """Return the distinct n-grams and contexts, of every length, needed to score a block."""
    full_ngrams = pd.unique(
        np.concatenate(
            [pd.unique(ngrams) for ngrams, *_ in _iter_block_ngrams(block, order)]
        )
    )
    suffixes = np.concatenate(
        [pd.unique(_ngram_suffix(full_ngrams, n)) for n in range(1, order + 1)]
    )
    lookup_keys = np.unique(np.concatenate([suffixes, suffixes >> 8]))
    block_columns = {
        name: pa.repeat(block[name][0], len(lookup_keys))
        for name in ("language", "block")
    }
    return pa.table({**block_columns, "gram": lookup_keys})


def _score_block(order: int, block: pa.Table, model_rows: pa.Table) -> pa.Table:
    ngrams, discounted_prob, backoff = (
        model_rows[name].to_numpy() for name in ("gram", "share", "backoff")
    )
    get_row_indices = pd.Index(ngrams).get_indexer
    full_ngrams = ngrams[ngrams >= 256**order]
    probability = np.full(len(full_ngrams), 1 / _SYMBOLS)
    for length in range(1, order + 1):
        suffix = _ngram_suffix(full_ngrams, length)
        probability = (
            discounted_prob[get_row_indices(suffix)]
            + backoff[get_row_indices(suffix >> 8)] * probability
        )

    get_ngram_indices = pd.Index(full_ngrams).get_indexer
    surprisal = -np.log2(probability)
    bits = np.zeros(len(block))
    for text_ngrams, text_indices, offsets in _iter_block_ngrams(block, order):
        np.add.at(
            bits,
            text_indices,
            np.add.reduceat(surprisal[get_ngram_indices(text_ngrams)], offsets),
        )
    bits_per_symbol = bits / (block["n_bytes"].to_numpy() + 1.0)
    scored = block.select(["doc_id", "lang", "language", "n_bytes", "copies"])
    return scored.append_column("bits", [bits_per_symbol.round(_DECIMALS)])


def _bits_per_byte(docs: DataFrame, model: KneserNey, block_bytes: int) -> DataFrame:
    blocks = _partition_into_blocks(docs, block_bytes)
    order = model.order
    by_block = blocks.groupBy("language", "block")
    lookup_keys = by_block.applyInArrow(
        lambda block: _ngram_lookup_keys(order, block),
        "language bigint, block bigint, gram bigint",
    )
    # Keys are deduplicated per block, so even the most frequent n-gram has only one row per block.
    model_rows = lookup_keys.join(
        model.table.hint("merge"), ["language", "gram"], "left"
    )
    model_rows = model_rows.fillna({"share": 0.0, "backoff": 1.0}).groupBy(
        "language", "block"
    )
    passthrough_schema = blocks.select(
        "doc_id", "lang", "language", "n_bytes", "copies"
    ).schema.toDDL()
    return by_block.cogroup(model_rows).applyInArrow(
        lambda block, matched_rows: _score_block(order, block, matched_rows),
        f"{passthrough_schema}, bits double",
    )


def score_by_perplexity(
    docs: DataFrame, model: KneserNey, quantile: float = 0.9, block_bytes: int = 2**25
) -> DataFrame:
    """Score each full ``text`` with the model for its ``lang`` and flag low-perplexity documents.

    Returns one row per row of ``docs``: ``doc_id``, ``lang``, ``n_bytes``, ``perplexity`` (per
    byte), ``cutoff`` and ``kept``. The cutoff is the smallest perplexity that at least ``quantile``
    of the language's non-empty documents don't exceed. A task scores up to about ``block_bytes`` of
    text at a time and splits very long texts into chunks; neither affects the results.

    Null and empty texts have null perplexity and are not kept. Documents tied at the cutoff are all
    kept, including those in a language with no reference text, whose perplexity is 256. Null is
    treated as its own language. Duplicate rows and rows with null ids are counted and returned.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    scored = materialize(
        _bits_per_byte(docs, model, block_bytes)
        .withColumn("bits", when(col("n_bytes") > 0, col("bits")))
        .withColumn("copies", expr("explode(sequence(1, copies))"))
    )
    cutoff_bits = expr(
        f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY bits) AS most_bits"
    )
    return lookup(
        scored, scored.groupBy("language").agg(cutoff_bits), ["language"]
    ).selectExpr(
        "doc_id",
        "lang",
        "bigint(n_bytes)",
        "power(2, bits) AS perplexity",
        "power(2, most_bits) AS cutoff",
        "coalesce(bits <= most_bits, false) AS kept",
    )
