"""Frequent phrase mining with SON (Savasere, Omiecinski and Navathe, 1995) and collocation ranking.

The corpus is partitioned into shards. A globally frequent phrase must, in at least one shard, meet
the support threshold scaled to that shard's size. So every shard is mined in full at its local
threshold, the locally frequent phrases are unioned, and a second pass counts only those candidates.

If the shard count reached the support threshold, every phrase would be locally frequent. Shards are
therefore few and large, and each is mined by many tasks: its text is stored in *blocks* of bounded
size, whose phrase hashes are shuffled into *buckets*. Each bucket returns a candidate bitmap to each
block, so nothing is broadcast. Hash collisions can only add candidates; the second pass counts the
actual phrases.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from touchline.llm.batches import lengths_to_offsets, to_binary_array, text_slices
from touchline.llm.columns import sanitize_text
from touchline.operators.groups import (
    lookup,
    get_shuffle_task_count,
    skew_join,
    top_n_per_group,
)
from touchline.scratch import materialize

# Normalisation lowercases A-Z, and maps tabs to spaces and segment delimiters to line feeds.
_SEGMENT_DELIMITERS = ".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{_SEGMENT_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} ".encode() + b"\n" * len(_SEGMENT_DELIMITERS),
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _split_text(text: bytes, chunk_bytes: int) -> Iterator[bytes]:
    """Split normalised text at segment boundaries into chunks of about ``chunk_bytes`` bytes."""
    start = 0
    while start < len(text):
        end = text.find(b"\n", start + chunk_bytes) + 1 or len(text)
        yield text[start:end]
        start = end


def _pack_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack normalised text into compressed blocks, storing each language contiguously."""
    texts_by_lang, buffered_bytes = defaultdict(list), 0

    def build_block() -> pa.RecordBatch:
        sections = [b"\n".join([*texts, b""]) for texts in texts_by_lang.values()]
        compressed = zstandard.compress(b"".join(sections), 1)
        row = {
            "langs": list(texts_by_lang),
            "sizes": list(map(len, sections)),
            "packed": compressed,
        }
        return pa.RecordBatch.from_pylist([row])

    for batch in batches:
        for batch_slice in text_slices(batch["text"]):
            for lang, text in zip(*batch[batch_slice].to_pydict().values()):
                for chunk in _split_text(
                    text.translate(_NORMALIZATION_TABLE), block_bytes
                ):
                    texts_by_lang[lang].append(chunk)
                    buffered_bytes += len(chunk)
                    if buffered_bytes >= block_bytes:
                        yield build_block()
                        texts_by_lang, buffered_bytes = defaultdict(list), 0
    if texts_by_lang:
        yield build_block()


class _Block:
    """A tokenized block: its words in order, each with a language and a segment index."""

    def __init__(self, row: dict):
        text = np.frombuffer(zstandard.decompress(row["packed"]), np.uint8)
        separators = np.flatnonzero((text == ord(" ")) | (text == ord("\n")))
        lengths = np.diff(separators, prepend=-1) - 1
        ends_segment = text[separators] == ord("\n")
        ends_word = lengths > 0
        words = to_binary_array(
            np.delete(text, separators), lengths_to_offsets(lengths[ends_word])
        )
        self.words = words.dictionary_encode()
        self.piece = (np.cumsum(ends_segment) - ends_segment)[ends_word]
        self.langs = pa.array(row["langs"], pa.string())
        self.lang = np.searchsorted(
            np.cumsum(row["sizes"]), separators[ends_word], "right"
        )

    def phrases(
        self, max_words: int, buckets: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield start indices and keys (a bucket id plus 32 hash bits) for each phrase length."""

        def hash_values(values: pa.Array) -> np.ndarray:
            items = values.to_numpy(zero_copy_only=False)
            return np.fromiter(
                map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items)
            )

        word_hashes = hash_values(self.words.dictionary)[self.words.indices.to_numpy()]
        hashes = hash_values(self.langs)[self.lang]
        for offset in range(min(max_words, len(word_hashes))):
            hashes = (
                hashes[: len(word_hashes) - offset] ^ word_hashes[offset:]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> 32
            starts = np.flatnonzero(self.piece[: len(hashes)] == self.piece[offset:])
            phrase_hashes = hashes[starts]
            yield starts, (phrase_hashes >> 32) * np.uint64(
                buckets
            ) >> 32 << 32 | phrase_hashes & 0xFFFFFFFF

    def counts(self, starts: np.ndarray, length: int) -> pa.RecordBatch:
        """Count the phrases of ``length`` words that begin at ``starts``, per language."""
        word_ids = self.words.indices.to_numpy()
        word_columns = {
            f"word {offset}": word_ids[starts + offset] for offset in range(length)
        }
        occurrences = pa.table({"lang": self.lang[starts], **word_columns})
        phrase_counts = occurrences.group_by(occurrences.column_names, False).aggregate(
            [([], "count_all")]
        )
        columns = {
            name: phrase_counts[name].combine_chunks()
            for name in phrase_counts.column_names
        }
        decoded_words = [
            self.words.dictionary.take(columns[name]) for name in word_columns
        ]
        phrase = pc.binary_join_element_wise(
            *decoded_words or [pa.repeat(b"", len(phrase_counts))], b" "
        )
        lang = self.langs.take(columns["lang"])
        return pa.record_batch(
            [lang, phrase, columns["count_all"]], ["lang", "phrase", "count"]
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _count_hashes(
    min_count: int, max_words: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield sorted distinct hashes per block and bucket, with counts capped at ``min_count``."""
    for row in _iter_rows(batches):
        keys_by_length = [keys for _, keys in _Block(row).phrases(max_words, buckets)]
        if not keys_by_length:
            continue
        keys, counts = np.unique(np.concatenate(keys_by_length), return_counts=True)
        counts = np.minimum(counts, min_count).astype(np.min_scalar_type(min_count))
        bucket_ids = (keys >> 32).astype(np.int64)
        offsets = np.flatnonzero(np.diff(bucket_ids, prepend=-1, append=-1))
        yield pa.record_batch(
            {
                "block": np.full(len(offsets) - 1, row["block"]),
                "shard": np.full(len(offsets) - 1, row["shard"]),
                "bucket": bucket_ids[offsets[:-1]],
                "hashes": to_binary_array(keys.astype(np.uint32), offsets),
                "counts": to_binary_array(counts, offsets),
            }
        )


def _flag_frequent_hashes(
    supports: dict[int, int], min_count: int, hash_counts: pa.Table
) -> pa.Table:
    """Return a bitmap for each row of a bucket, marking the hashes frequent in any shard."""
    hashes, counts = (
        np.frombuffer(b"".join(hash_counts[name].to_pylist()), dtype)
        for name, dtype in (
            ("hashes", np.uint32),
            ("counts", np.min_scalar_type(min_count)),
        )
    )
    lengths = pc.binary_length(hash_counts["hashes"]).to_numpy() // hashes.itemsize
    shard_ids = np.repeat(hash_counts["shard"].to_numpy(), lengths)
    codes, unique_hashes = pd.factorize(hashes)
    is_candidate = np.zeros(len(unique_hashes), bool)
    for shard, support in supports.items():
        in_shard = shard_ids == shard
        is_candidate |= (
            np.bincount(codes[in_shard], counts[in_shard], len(unique_hashes))
            >= support
        )
    masks = np.split(is_candidate[codes], np.cumsum(lengths)[:-1])
    bitmaps = pa.array([np.packbits(mask).tobytes() for mask in masks], pa.binary())
    with_bitmaps = hash_counts.select(["block", "bucket"]).append_column(
        "bits", bitmaps
    )
    return with_bitmaps.append_column("length", pa.array(lengths, pa.int32()))


def _count_candidates(
    max_words: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        block = _Block(row)
        phrases = list(block.phrases(max_words, buckets))
        unique_keys, _ = np.unique(
            np.concatenate([keys for _, keys in phrases]), return_counts=True
        )
        masks = [
            np.unpackbits(
                np.frombuffer(bitmap["bits"], np.uint8), count=bitmap["length"]
            )
            for bitmap in row["answers"]
        ]
        candidates = pd.Index(unique_keys[np.concatenate(masks).view(bool)])
        yield block.counts(np.arange(len(block.words)), 0)
        for length, (starts, keys) in enumerate(phrases, 1):
            yield block.counts(starts[candidates.get_indexer(keys) >= 0], length)


def local_supports(shard_sizes: dict[int, int], min_count: int) -> dict[int, int]:
    """Return each shard's support threshold: its share of ``min_count`` by size, rounded up.

    Every globally frequent phrase meets the threshold in at least one shard.
    """
    total_size = sum(shard_sizes.values())
    return {
        shard: -(-min_count * size // total_size) for shard, size in shard_sizes.items()
    }


def candidate_counts(
    docs: DataFrame, min_count: int, max_words: int, shards: int, block_bytes: int
) -> DataFrame:
    """Return ``lang``, ``phrase`` and exact ``count`` for phrases that are frequent in any shard.

    The empty phrase is counted once per word, so its count is the language's total word count.
    """
    lang = coalesce(make_valid_utf8(col("lang").cast("string")), lit("und"))
    blocks = materialize(
        docs.select(lang.alias("lang"), sanitize_text().cast("binary").alias("text"))
        .mapInArrow(
            partial(_pack_blocks, block_bytes),
            "langs array<string>, sizes array<bigint>, packed binary",
        )
        .withColumn("block", monotonically_increasing_id())
        .withColumn("shard", pmod(xxhash64("block"), shards))
    )
    section_sizes = blocks.select("shard", explode("sizes").alias("size"))
    shard_sizes = dict(section_sizes.groupBy("shard").sum("size").collect())
    supports = local_supports(shard_sizes, min_count)
    n_buckets = math.ceil(sum(shard_sizes.values()) / block_bytes)
    n_partitions = get_shuffle_task_count(docs.sparkSession)

    hash_counts = blocks.mapInArrow(
        partial(_count_hashes, min_count, max_words, n_buckets),
        "block bigint, shard bigint, bucket bigint, hashes binary, counts binary",
    )
    candidate_bitmaps = (
        hash_counts.repartition(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _flag_frequent_hashes(supports, min_count, bucket),
            "block bigint, bucket bigint, bits binary, length int",
        )
        .repartition(n_partitions, "block")
        .groupBy("block")
        .agg(
            sort_array(collect_list(struct("bucket", "bits", "length"))).alias(
                "answers"
            )
        )
    )
    return (
        blocks.join(candidate_bitmaps.hint("shuffle_hash"), "block")
        .mapInArrow(
            partial(_count_candidates, max_words, n_buckets),
            "lang string, phrase binary, count bigint",
        )
        .groupBy("lang", col("phrase").cast("string").alias("phrase"))
        .agg(F.sum("count").alias("count"))
    )


def frequent_phrases(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    shards: int = 3,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Find phrases of up to ``max_words`` words occurring at least ``min_count`` times per language.

    Returns ``lang``, ``phrase``, its exact ``count``, and ``n``, the language's total word count.
    A-Z are lowercased, texts are split into segments at ``.,;:!?`` and line breaks, and segments
    into words at spaces and tabs. Phrases never span segments; overlapping occurrences count.
    Neither ``shards`` nor ``block_bytes``, the amount of text a task holds at a time, affects the
    result.

    A null language becomes ``und``. Null and empty texts have no words, and long texts are split
    across blocks at segment boundaries. Duplicate rows are all counted. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    if min(min_count, max_words, shards, block_bytes) < 1:
        raise ValueError(
            "min_count, max_words, shards and block_bytes must be at least 1"
        )
    candidates = candidate_counts(docs, min_count, max_words, shards, block_bytes)
    frequent = materialize(candidates.where(col("count") >= min_count))
    word_totals = frequent.where("phrase = ''").selectExpr("lang", "count AS n")
    return lookup(frequent.where("phrase != ''"), word_totals, ["lang"], "inner")


def _as_decimal(name: str) -> Column:
    return col(name).cast("decimal(38, 0)")


def _lowest_scoring_splits(phrases: DataFrame, subphrases: DataFrame) -> DataFrame:
    """Return the ``l``, ``r`` and ``score`` of each multi-word phrase's lowest-scoring split."""
    counts = phrases.selectExpr("lang", "phrase AS part", "count")
    score = call_function(
        "div",
        _as_decimal("a") * _as_decimal("a") * 10**6,
        _as_decimal("l") * _as_decimal("r"),
    )
    phrase_cols = ["lang", "phrase", "a", "n"]
    return (
        skew_join(subphrases, counts, ["lang", "part"], "inner")
        .repartition("lang", "phrase")
        .groupBy(*phrase_cols, "cut")
        .agg(
            expr("max(if(is_left, count, 0)) AS l"),
            expr("max(if(is_left, 0, count)) AS r"),
        )
        .groupBy(*phrase_cols)
        .agg(F.min(struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
        .select(*phrase_cols, "lowest.l", "lowest.r", "lowest.score")
    )


def rank_collocations(
    phrases: DataFrame, per_language: int = 2000, subsumption_percent: int = 50
) -> DataFrame:
    """Rank the multi-word phrases from ``frequent_phrases`` by association strength.

    A phrase that occurs ``a`` times is split in two at every word boundary. If the parts occur
    ``l`` and ``r`` times, the split scores exactly ``floor(1000000 * a * a / (l * r))``. The
    lowest-scoring split gives the ``score``, with ties going to the earliest. A phrase is dropped
    if a longer frequent phrase containing it has at least ``subsumption_percent`` of its count.

    Returns each language's top ``per_language`` by ``score`` and then ``a``, both descending, with
    ties broken by the byte order of ``phrase``. The columns are ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    n_words_expr = "size(split(phrase, ' '))"
    subphrases = (
        phrases.where(col("phrase").contains(" "))
        .selectExpr(
            "lang",
            "phrase",
            "count AS a",
            "n",
            f"explode(sequence(1, {n_words_expr} - 1)) cut",
        )
        .withColumn("is_left", explode(lit([True, False])))
        .withColumn(
            "part",
            expr(f"substring_index(phrase, ' ', cut - if(is_left, 0, {n_words_expr}))"),
        )
    )
    # The most frequent containing phrase adds a single word, so prefixes and suffixes suffice.
    superphrase_counts = subphrases.groupBy("lang", col("part").alias("phrase")).agg(
        F.max("a").alias("longer")
    )
    collocations = (
        _lowest_scoring_splits(phrases, subphrases)
        .join(superphrase_counts, ["lang", "phrase"], "left")
        .where(
            isnull("longer")
            | (_as_decimal("longer") * 100 < _as_decimal("a") * subsumption_percent)
        )
    )
    sort_order = [desc("score"), desc("a"), "phrase"]
    salt = pmod(xxhash64("phrase"), get_shuffle_task_count(phrases.sparkSession))
    top_per_salt = top_n_per_group(
        collocations.withColumn("salt", salt),
        ["lang", "salt"],
        sort_order,
        per_language,
    )
    rank = (
        row_number()
        .over(Window.partitionBy("lang").orderBy(*sort_order))
        .cast("bigint")
    )
    ranked = top_per_salt.select(
        "lang", rank.alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
    return ranked.where(col("rank") <= per_language)
