"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a weight and a low-dimensional latent vector, and each pair of terms in a text adds
the dot product of their vectors to its score. An insult and the name of a group can therefore be
toxic together even if neither is alone. Terms are lowercase words and their prefixes, which act as
stems shared by inflected forms. Each term is hashed to one of 2**31 buckets, and a text is
represented as a sparse row of its buckets.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, octet_length, struct, xxhash64

from touchline.llm.batches import (
    lengths_to_offsets,
    code_points,
    map_text_slices,
    slice_by_size,
)
from touchline.llm.columns import sanitize_text, with_struct_fields
from touchline.llm.factorization import FactorizationMachine, SparseRows
from touchline.llm.sampling import deduplicate_labels, seeded_sample
from touchline.scratch import materialize

_STEM_LENGTHS = (4, 5, 6)
# The multiplier must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
# Number of characters hashed at once. Each chunk is extended to the next word boundary.
_CHUNK_CHARS = 2**20
_CHUNK_PATTERN = re.compile(rf".{{1,{_CHUNK_CHARS}}}\w*", re.DOTALL)


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine with one feature per hash bucket that has a non-zero parameter."""

    buckets: np.ndarray
    machine: FactorizationMachine


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _hash_chunks(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    char_codes, bounds = code_points([f"{chunk.lower()} " for chunk in chunks])
    word_bounds = np.flatnonzero(
        np.diff(np.strings.isalnum(char_codes.view("U1")), prepend=False)
    )
    starts, ends = word_bounds[::2], word_bounds[1::2]
    rows = np.repeat(np.arange(len(chunks)), np.diff(np.searchsorted(starts, bounds)))

    # Prefix sums of weighted code points give any word's polynomial hash with one subtraction.
    prefix_sums = np.zeros(len(char_codes) + 1, np.uint64)
    np.cumsum(char_codes * _powers(_HASH_BASE, len(char_codes)), out=prefix_sums[1:])
    inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(char_codes))[starts]
    term_hashes = [
        (rows, (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers + 1)
    ]
    for length in _STEM_LENGTHS:
        eligible = np.flatnonzero(ends - starts >= length)
        stem_sums = (
            prefix_sums[starts[eligible] + length] - prefix_sums[starts[eligible]]
        )
        term_hashes.append((rows[eligible], stem_sums * inverse_powers[eligible]))
    rows, hashes = (np.concatenate(parts) for parts in zip(*term_hashes))
    return rows, ((hashes ^ hashes >> 29) * np.uint64(_HASH_BASE) >> 33).astype(
        np.int64
    )


def hashed_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and hash bucket of every word and stem.

    Words are alphanumeric sequences. Each batch covers about a million characters.
    """
    chunks_by_text = [
        _CHUNK_PATTERN.findall(text) if len(text) > _CHUNK_CHARS else [text]
        for text in texts.to_pylist()
    ]
    text_indices = np.repeat(
        np.arange(len(chunks_by_text)),
        [len(text_chunks) for text_chunks in chunks_by_text],
    )
    chunks = [chunk for text_chunks in chunks_by_text for chunk in text_chunks]
    for batch_slice in slice_by_size([len(chunk) for chunk in chunks]):
        rows, buckets = _hash_chunks(chunks[batch_slice])
        yield text_indices[batch_slice][rows], buckets


def _to_distinct_sparse_rows(
    coordinates: list[tuple[np.ndarray, np.ndarray]], n_rows: int, n_columns: int
) -> SparseRows:
    packed = np.sort(
        np.concatenate([rows << 31 | columns for rows, columns in coordinates])
    )
    rows, columns = np.divmod(packed[np.diff(packed, prepend=-1) > 0], 2**31)
    return SparseRows(np.bincount(rows, minlength=n_rows), columns, n_columns)


def _extract_buckets(texts: pa.Array) -> pa.ListArray:
    rows = _to_distinct_sparse_rows(list(hashed_terms(texts)), len(texts), 2**31)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(rows.lengths), rows.columns.astype(np.int32)
    )


def fit_buckets(
    texts: pa.ChunkedArray, labels: np.ndarray, rank: int, seed: int
) -> ToxicityModel:
    """Fit a model to randomly ordered texts, each given as a list of distinct hash buckets."""
    encoded = pc.list_flatten(texts).dictionary_encode().combine_chunks()
    lengths = pc.list_value_length(texts).to_numpy()
    rows = SparseRows(lengths, encoded.indices.to_numpy(), len(encoded.dictionary))
    machine = FactorizationMachine.fit(rows, labels, rank, seed)
    active_features = machine.in_use
    return ToxicityModel(
        encoded.dictionary.to_numpy()[active_features], machine.only(active_features)
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_fit_rows: int = 50_000,
    max_fit_bytes: int = 2**25,
    rank: int = 8,
    seed: int = 42,
) -> ToxicityModel:
    """Train a model to predict the ``toxic`` column of ``labels`` from a document's full ``text``.

    Training uses a seeded sample of labelled texts, limited to ``max_fit_rows`` rows and
    ``max_fit_bytes`` bytes. Every term in the sample is a feature with ``rank`` latent factors.

    Null labels, conflicting labels and labels without an id or a matching document are ignored.
    Duplicate texts count once. With no labels, the model classifies every text as non-toxic.
    """
    sampled_labels = seeded_sample(
        deduplicate_labels(labels, "toxic"), max_fit_rows, xxhash64("doc_id", lit(seed))
    )
    labelled = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        labelled.withColumn("order", xxhash64("text", "label", lit(seed)))
    )
    # One id can match many texts, so the row limit is applied again after the join.
    sizes = examples.select("order", octet_length("text").alias("size")).distinct()
    candidates = (
        sizes.where(col("size") <= max_fit_bytes).orderBy("order").limit(max_fit_rows)
    )
    sort_keys, byte_counts = (
        column.to_numpy() for column in candidates.toArrow().columns
    )
    cutoff = max(
        sort_keys[np.cumsum(byte_counts) <= max_fit_bytes].tolist(), default=None
    )

    training_examples = examples.where(col("order") <= cutoff).dropDuplicates(["order"])
    terms = map_text_slices(_extract_buckets, col("text"), "array<int>").alias("terms")
    sample = (
        training_examples.select("order", "label", terms).toArrow().sort_by("order")
    )
    return fit_buckets(sample["terms"], sample["label"].to_numpy(), rank, seed)


def _score(model: ToxicityModel) -> Column:
    def compute_scores(texts: pa.Array) -> pa.Array:
        coordinates = []
        for rows, buckets in hashed_terms(texts):
            columns = pd.Index(model.buckets.astype(np.int64)).get_indexer(buckets)
            coordinates.append((rows[columns >= 0], columns[columns >= 0]))
        rows = _to_distinct_sparse_rows(coordinates, len(texts), len(model.buckets))
        return pa.array(model.machine.probabilities(rows))

    return map_text_slices(compute_scores, sanitize_text(), "double")


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``) without a shuffle.

    The score depends only on the full ``text``, so duplicate rows get the same score. Null and
    empty texts have no terms and are scored by the model's bias alone. Existing ``score`` and
    ``predicted`` columns are replaced; all others are preserved, including nulls. Empty input gives
    empty output.
    """
    scored = with_struct_fields(docs, struct(_score(model).alias("score")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` classifies as toxic, leaving the rest unchanged."""
    return docs.where(_score(model) < threshold)
