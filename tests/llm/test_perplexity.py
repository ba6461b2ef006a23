"""Tests that sharded perplexity scoring matches a reference Kneser-Ney implementation."""

import math
import tracemalloc
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from tests.helpers import create_df, collect_rows
from tests.llm.corpus import make_documents, make_edge_case_documents, make_prose
from touchline.llm import perplexity, queries


def reference_ngrams(text: str | None, order: int) -> list[tuple]:
    symbols = ["begin"] * (order - 1) + list((text or "").encode()) + ["end"]
    return [tuple(symbols[end - order : end]) for end in range(order, len(symbols) + 1)]


def reference_discounts(counts: Counter) -> list[float]:
    n, discounts = Counter(counts.values()), [0]
    for count in (1, 2, 3):
        is_defined = n[1] + n[2] and n[count]
        base = is_defined and n[1] / (n[1] + 2 * n[2])
        estimate = is_defined and count - (count + 1) * base * (n[count + 1] / n[count])
        discounts.append(estimate if 0 < estimate < count else count / 2)
    return discounts


def reference_kneser_ney(texts: list[str | None], order: int):
    """Return an n-gram probability function with interpolated modified Kneser-Ney smoothing."""
    counts = Counter(ngram for text in texts for ngram in reference_ngrams(text, order))
    counts_by_context = defaultdict(Counter)
    discounts = {}
    for length in range(order, 0, -1):
        discounts[length] = reference_discounts(counts)
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count
        counts = Counter(ngram[1:] for ngram in counts)

    @cache
    def probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / 256
        next_counts = counts_by_context[ngram[:-1]]
        discount = discounts[len(ngram)]
        if not next_counts:
            return probability(ngram[1:])
        backoff_mass = sum(discount[min(count, 3)] for count in next_counts.values())
        freq = next_counts[ngram[-1]]
        return (
            freq - discount[min(freq, 3)] + backoff_mass * probability(ngram[1:])
        ) / next_counts.total()

    return probability


@pytest.mark.parametrize("order", [3, 7])
def test_perplexities_and_cutoffs_match_reference(tight_spark, order):
    train_rows = [
        (n, make_prose(n, 40, lang), lang) for n in range(15) for lang in ("ka", "zu")
    ]
    train_rows += [(20, make_prose(20), None), (21, None, "ka"), train_rows[0]]
    rows = [
        (n, make_prose(n, n, lang), lang)
        for n in range(30, 50)
        for lang in ("ka", "zu", "py")
    ]
    rows += [row[:3] for row in make_edge_case_documents()]
    model = perplexity.fit_kneser_ney(make_documents(tight_spark, train_rows), order)
    docs = make_documents(tight_spark, rows)
    result = collect_rows(
        perplexity.score_by_perplexity(docs, model, 0.75, block_bytes=2000)
    )
    assert Counter(row["doc_id"] for row in result) == Counter(row[0] for row in rows)

    for lang in ("ka", "zu", "py", None):
        probability = reference_kneser_ney(
            [text for _, text, doc_lang in train_rows if doc_lang == lang], order
        )
        doc_ngrams = [
            reference_ngrams(text, order)
            for _, text, doc_lang in rows
            if text and doc_lang == lang
        ]
        doc_log_probs = (
            [math.log(probability(ngram)) for ngram in ngrams] for ngrams in doc_ngrams
        )
        expected = sorted(
            math.exp(-sum(log_probs) / len(log_probs)) for log_probs in doc_log_probs
        )
        scored_rows = [row for row in result if row["lang"] == lang and row["n_bytes"]]
        assert sorted(row["perplexity"] for row in scored_rows) == pytest.approx(
            expected, rel=1e-4
        )
        for row in scored_rows:
            assert row["cutoff"] == pytest.approx(
                expected[math.ceil(0.75 * len(doc_ngrams)) - 1], 1e-4
            )
            assert row["kept"] == (row["perplexity"] <= row["cutoff"])
    empty_doc_results = {
        (row["perplexity"], row["kept"]) for row in result if not row["n_bytes"]
    }
    assert empty_doc_results == {(None, False)}


@pytest.mark.parametrize("order", [2, 5, 7])
@pytest.mark.parametrize("stretch", [1, 3, 8])
def test_chunking_does_not_drop_or_duplicate_ngrams(monkeypatch, order, stretch):
    monkeypatch.setattr(perplexity, "_STRETCH_GRAMS", stretch)
    texts = [make_prose(1, lang="zu")[:length] for length in range(20)]
    actual = defaultdict(list)
    for ngrams, doc_indices, starts in perplexity._iter_ngrams(
        [text.encode() for text in texts], order
    ):
        for doc_index, doc_ngrams in zip(
            doc_indices, np.split(ngrams, starts[1:]), strict=True
        ):
            actual[doc_index] += doc_ngrams.tolist()
    sentinels = {"begin": 255, "end": 254}
    for i, text in enumerate(texts):
        ngram_bytes = (
            [1, *(sentinels.get(sym, sym) for sym in ngram)]
            for ngram in reference_ngrams(text, order)
        )
        assert actual[i] == [int.from_bytes(ngram) for ngram in ngram_bytes]


def test_ngram_iteration_limits_peak_memory_on_large_text():
    large_text = make_prose(1).encode() * 60_000
    tracemalloc.start()
    try:
        count = sum(
            len(ngrams) for ngrams, *_ in perplexity._iter_ngrams([large_text], 5)
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert count == len(large_text) + 1
    assert peak < 3 * len(large_text)


def test_multi_chunk_text_perplexity_matches_reference(spark):
    train_texts = [make_prose(n) for n in range(5)]
    texts = [
        make_prose(7),
        make_prose(8) * 2000 + make_prose(9, lang="zu") * 1500,
        make_prose(10),
    ]
    model = perplexity.fit_kneser_ney(make_documents(spark, enumerate(train_texts)), 3)
    scored_df = perplexity.score_by_perplexity(
        make_documents(spark, enumerate(texts)), model
    )
    probability = reference_kneser_ney(train_texts, 3)
    expected = {}
    for doc_id, text in enumerate(texts):
        ngram_counts = Counter(reference_ngrams(text, 3))
        log_likelihood = sum(
            count * math.log(probability(ngram))
            for ngram, count in ngram_counts.items()
        )
        expected[doc_id] = math.exp(-log_likelihood / ngram_counts.total())
    actual = {row["doc_id"]: row["perplexity"] for row in collect_rows(scored_df)}
    assert actual == pytest.approx(expected, rel=1e-4)


def test_scoring_scales_partitions_with_text_size_and_reuses_shuffle(spark):
    docs = make_documents(spark, [(n, "x" * 900) for n in range(24)])
    model_df = create_df(
        spark, "language bigint, gram bigint, share double, backoff double", []
    )
    scored_df = perplexity._bits_per_byte(
        docs, perplexity.KneserNey(model_df, 3), block_bytes=2000
    )
    assert len(scored_df.collect()) == 24
    assert scored_df.rdd.getNumPartitions() == 12
    assert "ReusedExchange" in scored_df._jdf.queryExecution().executedPlan().toString()


def test_reference_probabilities_sum_to_one():
    probability = reference_kneser_ney([make_prose(1), make_prose(2)], 3)
    for context in (b"ka", b"xa", b"xx"):
        total = sum(
            probability((*context, symbol)) for symbol in (*range(254), "begin", "end")
        )
        assert total == pytest.approx(1)


def test_filter_separates_held_out_documents_by_quality(spark, sample, tmp_path):
    labels = queries.read_corpus_table(spark, sample, "labels")
    labels.where("doc_id % 2 = 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    scored_df = queries.perplexity_verdicts(spark, tmp_path)
    held_out_pdf = scored_df.where("doc_id % 2 = 1").join(labels, "doc_id").toPandas()
    assert held_out_pdf.kept[held_out_pdf.quality == 1].mean() > 0.97
    assert held_out_pdf.kept[held_out_pdf.quality == 0].mean() < 0.5
