"""Compression-based language identification.

Each language has a zstandard dictionary of raw sample text. A text is compressed with every
dictionary; the smallest output identifies the language it shares the most substrings with.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    lit,
    regexp_extract_all,
    sort_array,
    when,
    xxhash64,
)

from touchline.llm.batches import map_text_slices
from touchline.llm.columns import sanitize_text, with_struct_fields
from touchline.llm.sampling import seeded_sample
from touchline.operators.groups import top_n_per_group

UNDETERMINED = "und"

_PREDICTION_TYPE = pa.struct(
    {"closest": pa.string(), "score": pa.float64(), "margin": pa.float64()}
)
_SNIPPET_CHARS = 128
# Window size in bytes. Without windowing, a long text would act as its own dictionary.
_WINDOW = 4096
# zstandard stores a block uncompressed if the savings are too small, which would tie all languages
# on a short text. This padding ensures that the block is always compressed.
_PADDING = bytes(64)
# Softmax temperature: the gap in compressed bytes that makes a language e times as likely.
_TEMPERATURE = 2.0
# ASCII digits, punctuation and control characters carry no language signal.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def _normalize_text(text: str) -> bytes:
    return b" %b " % b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())


def fit_dictionaries(
    docs: DataFrame,
    dictionary_chars: int = 2**16,
    max_fit_rows: int = 1000,
    max_languages: int = 1000,
    seed: int = 42,
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` from random, distinct snippets of its ``text``.

    Snippets are drawn from anywhere in a seeded sample of at most ``max_fit_rows`` distinct texts
    per language. Rows with no language or no letters are ignored. Languages are ordered by
    descending frequency. Raises ``ValueError`` if there are more than ``max_languages``, because
    every dictionary is sent to every task.
    """
    has_letter = col("text").rlike(r"\p{L}")
    texts = docs.select(col("lang").cast("string"), sanitize_text().alias("text"))
    sort_key = xxhash64("text", lit(seed))
    snippet_array = regexp_extract_all("text", lit(f"(?s).{{1,{_SNIPPET_CHARS}}}"), 0)
    snippets = (
        seeded_sample(texts.filter("text != ''"), max_fit_rows, sort_key, by=["lang"])
        .select("lang", explode(snippet_array).alias("text"))
        .filter(has_letter)
        .distinct()
    )
    sampled = top_n_per_group(
        snippets, ["lang"], [sort_key], max(dictionary_chars // _SNIPPET_CHARS, 1)
    )
    per_language = sampled.groupBy("lang").agg(sort_array(collect_list("text")))
    with_counts = per_language.join(texts.groupBy("lang").count(), "lang")
    rows = with_counts.orderBy(desc("count"), "lang").limit(max_languages + 1).collect()
    if len(rows) > max_languages:
        raise ValueError(
            f"the documents have more than max_languages={max_languages} languages"
        )
    return {lang: _normalize_text(" ".join(texts)) for lang, texts, _ in rows}


def _build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        level, source_size=_WINDOW, dict_size=len(content), min_match=4
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _classify(
    dictionaries: Mapping[str, bytes], level: int, texts: pa.Array
) -> pa.StructArray:
    languages = list(dictionaries)
    compressors = [
        _build_compressor(content, level) for content in dictionaries.values()
    ]

    def classify(text: str) -> tuple[str, float, float]:
        letters = _normalize_text(text)
        windows = [
            letters[start : start + _WINDOW] + _PADDING
            for start in range(0, len(letters), _WINDOW)
        ]
        sizes = np.array(
            [
                sum(len(codec.compress(window)) for window in windows)
                for codec in compressors
            ]
        )
        smallest, *larger = np.sort(sizes)
        score = 1 / np.exp((smallest - sizes) / _TEMPERATURE).sum()
        return (
            languages[sizes.argmin()],
            score,
            1 - smallest / larger[0] if larger else 1.0,
        )

    letter_mask = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
    rows = [
        classify(text) if has_letter and languages else (UNDETERMINED, 0.0, 0.0)
        for text, has_letter in zip(texts.to_pylist(), letter_mask)
    ]
    return pa.array(rows, _PREDICTION_TYPE)


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.03,
    level: int = 5,
) -> DataFrame:
    """Identify the language of each row's full ``text``, without a shuffle.

    ``closest`` is the language whose dictionary compresses the text best at this ``level``, and
    ``score`` (0 to 1) is its confidence. ``margin`` is the fraction of bytes saved relative to the
    runner-up. Below ``min_margin``, ``rejected`` is true and ``language`` is ``und``; otherwise it
    equals ``closest``. Existing columns with these five names are overwritten; others are kept.

    Null texts and texts with no letters are rejected with ``closest`` set to ``und`` and score 0,
    as are all texts if ``dictionaries`` is empty. Ties go to the earlier dictionary, with a margin
    of 0. Duplicate rows get the same result, and empty input returns an empty DataFrame.
    """
    classify = partial(_classify, dict(dictionaries), level)
    prediction = map_text_slices(
        classify, sanitize_text(), "closest string, score double, margin double"
    )
    rejected = (col("margin") < min_margin) | (col("score") == 0)
    language = when(rejected, UNDETERMINED).otherwise(col("closest"))
    return with_struct_fields(docs, prediction).withColumns(
        {"rejected": rejected, "language": language}
    )
