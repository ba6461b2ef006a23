"""Quality filtering using text statistics, two fixed rules and an isolation forest.

Hand-tuned thresholds on symbols, capitals or repetition don't generalize across corpora. Instead,
the forest scores each document's statistics for anomalies, and labelled rows set the threshold.
"""

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    expr,
    greatest,
    lit,
    xxhash64,
)

from touchline.llm.batches import (
    lengths_to_offsets,
    code_points,
    map_text_slices,
    slice_by_size,
)
from touchline.llm.columns import sanitize_text
from touchline.llm.isolation_forest import IsolationForest
from touchline.llm.sampling import collect_sample, deduplicate_labels
from touchline.operators.groups import skew_join
from touchline.scratch import materialize

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_plain_words",
    "n_short_words",
)
# Model features as (numerator, denominator) pairs; ratios are independent of text length.
_RATIO_COLUMNS = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_letters", "word_chars"),
    ("n_capitals", "n_letters"),
    ("n_plain_words", "n_words"),
    ("n_short_words", "n_words"),
)
_WHITE_SPACE, _SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
_WORD_SEPARATOR = re.compile(f"[{_WHITE_SPACE}]")
# Approximate chunk size, which limits the length of per-character arrays.
_PIECE_CHARS = 2**21
# Scores are rounded to this many decimals to bound the size of their histogram.
_DECIMALS = 4
# A score that is anomalous in any corpus, used when the labels can't calibrate a threshold.
_DEFAULT_THRESHOLD = 0.65


def _ascii_mask(char_codes: np.ndarray, ascii_characters: str) -> np.ndarray:
    lookup_table = np.zeros(129, bool)
    lookup_table[list(ascii_characters.encode())] = True
    return lookup_table[np.minimum(char_codes, 128)]


def _repeated_trigram_mask(word_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any trigram that occurs more than once in the same text."""
    starts = np.flatnonzero(rows[:-2] == rows[2:])
    ngram_ids = rows[starts]
    for offset in range(3):
        ngram_ids, _ = pd.factorize(ngram_ids << 32 | word_ids[starts + offset])
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(word_ids), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask


def _pieces(text: str) -> Iterator[str]:
    """Split text at word boundaries into one or more chunks of about ``_PIECE_CHARS``."""
    start = 0
    while separator := _WORD_SEPARATOR.search(text, start + _PIECE_CHARS):
        yield text[start : separator.start()]
        start = separator.end()
    yield text[start:]


def _additive_counts(
    texts: list[str],
) -> tuple[dict[str, np.ndarray], pa.DictionaryArray]:
    """Return the per-text counts that can be summed across chunks, and all words in order."""
    char_codes, offsets = code_points([f"{text} " for text in texts])
    in_word = ~_ascii_mask(char_codes, _WHITE_SPACE)
    is_letter = np.strings.isalpha(char_codes.view("U1"))
    word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    n_words = np.diff(np.searchsorted(starts, offsets))
    rows = np.repeat(np.arange(len(texts)), n_words)
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(ends - starts)),
        pa.py_buffer(char_codes[in_word]),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    is_alpha_word = np.logical_and.reduceat(is_letter, word_boundaries)[::2]

    def count_characters(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, offsets[:-1], dtype=np.int64)

    def count_words(mask: np.ndarray) -> np.ndarray:
        return np.bincount(rows[mask], minlength=len(texts))

    counts = {
        "n_words": n_words,
        "word_chars": count_characters(in_word),
        "n_symbols": count_characters(_ascii_mask(char_codes, _SYMBOLS)),
        "n_letters": count_characters(is_letter),
        "n_capitals": count_characters(np.strings.isupper(char_codes.view("U1"))),
        "n_plain_words": count_words(is_alpha_word),
        "n_short_words": count_words(is_alpha_word & (ends - starts <= 3)),
    }
    return counts, words


def _word_counts(texts: list[str]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return ``_additive_counts`` and dictionary-encoded word ids for texts of any length."""
    chunks_by_text = [list(_pieces(text)) for text in texts]
    chunks = [chunk for group in chunks_by_text for chunk in group]
    text_starts = lengths_to_offsets(list(map(len, chunks_by_text)))[:-1]
    slices = slice_by_size(list(map(len, chunks)), _PIECE_CHARS)
    counts, words = zip(
        *(_additive_counts(chunks[chunk_slice]) for chunk_slice in slices)
    )
    totals = {
        name: np.add.reduceat(
            np.concatenate([part[name] for part in counts]), text_starts
        )
        for name in counts[0]
    }
    encoded_words = pa.chunked_array(words).unify_dictionaries()
    return totals, np.concatenate(
        [part.indices.to_numpy() for part in encoded_words.chunks]
    )


def _line_counts(text: str) -> tuple[int, int]:
    """Return the number of non-blank lines and how many of them duplicate an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_WHITE_SPACE)]
    return len(lines), len(lines) - len(set(lines))


def _compute_batch_statistics(batch: pa.Array) -> pa.StructArray:
    texts = batch.to_pylist()
    statistics, word_ids = _word_counts(texts)
    rows = np.repeat(np.arange(len(texts)), statistics["n_words"])
    repeated_word_rows = rows[_repeated_trigram_mask(word_ids, rows)]
    statistics["n_repeat_words"] = np.bincount(repeated_word_rows, minlength=len(texts))
    statistics["n_lines"], statistics["n_dup_lines"] = zip(*map(_line_counts, texts))
    return pa.StructArray.from_arrays(
        [pa.array(statistics[name]) for name in STATISTICS], STATISTICS
    )


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and exact counts over the full ``text``; all 0 for null or empty text.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    occurrences of ``#*$%&|<>``, ``n_lines`` non-blank lines, ``n_dup_lines`` those that duplicate
    an earlier line, ``n_repeat_words`` words in repeated trigrams, ``n_plain_words`` alphabetic
    words, and ``n_short_words`` alphabetic words of up to three letters, a language-independent
    proxy for stop words.
    """
    statistics = map_text_slices(
        _compute_batch_statistics,
        sanitize_text(),
        ", ".join(f"{name} bigint" for name in STATISTICS),
    )
    return docs.select("doc_id", statistics.alias("counted")).select(
        "doc_id", "counted.*"
    )


def _ratio_features() -> list[Column]:
    return [
        (col(num) / greatest(denom, lit(1))).alias(num) for num, denom in _RATIO_COLUMNS
    ]


def _anomaly_score(forest: IsolationForest) -> Column:
    @arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ratios in batches:
            features = (
                ratios.flatten().to_numpy().reshape(len(ratios), len(_RATIO_COLUMNS))
            )
            yield pa.array(forest.scores(features).round(_DECIMALS))

    return score_batches(array(*_ratio_features()))


def _calibrate_threshold(labelled: DataFrame) -> float:
    """Return the threshold that misclassifies the fewest rows, midway between adjacent scores."""
    histogram = labelled.groupBy("anomaly").agg(
        F.sum("label").alias("good"), count("*").alias("all")
    )
    table = histogram.toArrow().sort_by("anomaly")
    scores, n_positive, n_total = (
        table[name].to_numpy() for name in ("anomaly", "good", "all")
    )
    if n_positive.sum() in (0, n_total.sum()):
        return max([_DEFAULT_THRESHOLD, *scores[n_positive > 0].tolist()])
    cutoff_index = np.cumsum(2 * n_positive - n_total).argmax()
    return float(scores[cutoff_index] + np.append(scores, 1.0)[cutoff_index + 1]) / 2


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    trees: int = 200,
    tree_rows: int = 256,
    max_fit_rows: int = 50_000,
    seed: int = 42,
) -> DataFrame:
    """Flag which documents to keep, returning one row per input row.

    Returns the ``rule_statistics`` columns plus ``base_failed`` (fewer than ``min_words`` words, or
    more than ``max_repeat_percent`` of them repeated), ``kept``, ``anomaly`` and ``anomaly_limit``.
    A document is kept if it passes the base rules and its anomaly score is at most the threshold.
    The forest is fitted on a seeded sample of at most ``max_fit_rows`` labelled documents that pass
    the base rules. The threshold is calibrated on all such documents, using the ``quality`` column
    of ``labels`` (1 is good).

    Null and empty texts fail the base rules, and long texts are not truncated. Duplicate rows and
    tied scores get the same result. Labels that are null, have a null id or conflict are ignored,
    but documents with a null id are still scored. If the labels contain only one class, the
    threshold is the greater of 0.65 and the highest score of a good document; with no labels, only
    the base rules apply. Other columns are ignored, and empty input produces empty output.
    """
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    doc_stats = materialize(
        rule_statistics(docs).withColumn("base_failed", base_failed)
    )
    eligible_docs = doc_stats.where("NOT base_failed AND doc_id IS NOT NULL")
    labelled = materialize(
        skew_join(
            eligible_docs, deduplicate_labels(labels, "quality"), ["doc_id"], "inner"
        )
    )

    candidates = labelled.select(
        xxhash64("doc_id", *STATISTICS, lit(seed)).alias("order"), *_ratio_features()
    )
    sample = collect_sample(candidates, max_fit_rows, "order")
    features = np.column_stack([sample[name].to_numpy() for name, _ in _RATIO_COLUMNS])
    anomaly_score = _anomaly_score(
        IsolationForest.grow(features, trees, tree_rows, seed)
    )

    threshold = _calibrate_threshold(
        labelled.select("label", anomaly_score.alias("anomaly"))
    )
    scored = doc_stats.withColumns(
        {"anomaly": anomaly_score, "anomaly_limit": lit(threshold)}
    )
    return scored.withColumn(
        "kept", expr("NOT base_failed AND anomaly <= anomaly_limit")
    )
