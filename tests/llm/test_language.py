"""Tests for compression-based language identification, including undetermined results."""

import math
import re

import pytest
import zstandard

from tests.helpers import collect_values
from tests.llm.corpus import SYLLABLES, make_documents, make_prose
from touchline.llm import language, queries


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, make_prose(n, 200, lang), lang) for lang in SYLLABLES for n in range(20)
    ]
    return make_documents(
        spark,
        [*rows, (1, make_prose(1, 9, "zu"), "zu"), (2, "12", "xx"), (3, "ab", None)],
    )


@pytest.fixture(scope="module")
def dictionaries(training):
    return language.fit_dictionaries(training, dictionary_chars=8192, max_fit_rows=10)


def test_dictionaries_are_bounded_and_ordered_by_language_frequency(
    training, dictionaries
):
    assert list(dictionaries) == ["zu", "ka", "py"]
    assert all(
        7000 < len(dict_bytes.decode()) < 8300 for dict_bytes in dictionaries.values()
    )
    with pytest.raises(ValueError, match="max_languages"):
        language.fit_dictionaries(training, max_languages=2)


def test_identifies_short_uppercase_and_long_texts(spark, dictionaries):
    rows = [
        (n, make_prose(n, 6, lang).upper(), lang)
        for lang in SYLLABLES
        for n in range(50, 70)
    ]
    rows.append(
        (1, f"{make_prose(1, 3000, 'zu')}\n{make_prose(1, 60_000, 'ka')}", "ka")
    )
    result = language.identify_language(
        make_documents(spark, rows), dictionaries
    ).toPandas()
    assert (result.closest == result.lang).all()
    assert (result.language == result.lang).mean() > 0.95
    assert result.score.between(0.5, 1).all()


def reference_compressed_size(text: str, dict_bytes: bytes) -> int:
    """Return the total compressed size of a text's words, compressing each window separately."""
    words = re.findall(r"[a-z\x80-\U0010ffff]+", text.lower())
    data = f" {' '.join(words)} ".encode()
    params = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=4096, dict_size=len(dict_bytes), min_match=4
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dict_bytes, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    return sum(
        len(compress(data[offset : offset + 4096] + bytes(64)))
        for offset in range(0, len(data), 4096)
    )


def test_mixed_language_texts_match_reference_implementation(spark, dictionaries):
    texts = [
        f"{make_prose(n, 1 + n**2)}, 7 {make_prose(n, 900 - 25 * n, 'zu').upper()}"
        for n in range(36)
    ]
    result = language.identify_language(
        make_documents(spark, enumerate(texts)), dictionaries
    )
    expected = []
    for doc_id, text in enumerate(texts):
        sizes = {
            lang: reference_compressed_size(text, dict_bytes)
            for lang, dict_bytes in dictionaries.items()
        }
        best, second_best, _ = sorted(sizes, key=sizes.get)
        score = 1 / sum(math.exp((sizes[best] - size) / 2) for size in sizes.values())
        prediction = best if sizes[best] <= 0.97 * sizes[second_best] else "und"
        expected.append((doc_id, best, prediction, pytest.approx(score)))
    assert {row[2] for row in expected} == {"ka", "zu", "und"}
    assert collect_values(result, "doc_id", "closest", "language", "score") == expected


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    docs = make_documents(spark, enumerate([None, "", " \n", "12 + 3 = 15 😀 —"]))
    result = language.identify_language(docs, dictionaries)
    predictions = collect_values(result, "closest", "language", "score", "rejected")
    assert predictions == [("und", "und", 0, True)] * 4


def test_low_margin_predictions_are_rejected_but_report_closest_language(
    spark, dictionaries
):
    tied_dictionaries = {
        "first": dictionaries["ka"],
        "second": dictionaries["ka"],
        "zu": dictionaries["zu"],
    }
    result = language.identify_language(
        make_documents(spark, [(1, make_prose(99)), (2, "αβγ δεζ")]), tied_dictionaries
    )
    predictions = collect_values(result, "closest", "language", "margin", "rejected")
    assert predictions == [("first", "und", 0, True)] * 2


def test_held_out_accuracy_on_sample_data(spark, sample):
    labels_df = queries.read_corpus_table(spark, sample, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.language_predictions(spark, sample).join(labels_df, "doc_id").toPandas()
    )
    assert 0.2 < rows.held_out.mean() < 0.3
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() > 0.99
