"""Tests for rule statistics and isolation forest detection of low-quality text the base rules miss."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, create_df, collect_rows, collect_values
from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_documents,
    make_edge_case_documents,
    make_prose,
    run_table_sql,
)
from touchline.llm import quality_rules, queries, statements
from touchline.llm.isolation_forest import IsolationForest


def test_statistics_match_hand_computed_values(spark):
    text = "a b c a b c\n\n \nÉé #|\r\nÉé #|\nÉé #|\n \nLong x x x"
    (row,) = collect_rows(
        quality_rules.rule_statistics(make_documents(spark, [(1, text)]))
    )
    assert row == {
        "doc_id": 1,
        "n_words": 13,
        "word_chars": 28,
        "n_symbols": 6,
        "n_dup_lines": 1,
        "n_repeat_words": 6,
        "n_lines": 5,
        "n_letters": 19,
        "n_capitals": 4,
        "n_plain_words": 10,
        "n_short_words": 9,
    }


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("aaÉ#😀  \t\n", max_size=60), min_size=1, max_size=5),
    st.sampled_from([1, 4, 15, 1000]),
)
def test_statistics_match_reference_for_any_chunk_size(texts, chunk_chars):
    def reference_statistics(text: str) -> dict[str, int]:
        words = re.findall(r"[^ \t\n]+", text)
        lines = [line for line in text.split("\n") if line.split()]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        repeat_starts = [
            i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
        ]
        return {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": text.count("#"),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(
                {i + offset for i in repeat_starts for offset in range(3)}
            ),
            "n_lines": len(lines),
            "n_letters": sum(map(str.isalpha, text)),
            "n_capitals": text.count("É"),
            "n_plain_words": sum(map(str.isalpha, words)),
            "n_short_words": sum(word.isalpha() and len(word) <= 3 for word in words),
        }

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality_rules, "_PIECE_CHARS", chunk_chars)
        assert quality_rules._compute_batch_statistics(
            pa.array(texts)
        ).to_pylist() == list(map(reference_statistics, texts))


def test_applies_only_base_rules_without_labels(spark, tmp_path):
    texts = [make_prose(1, 49), make_prose(1, 50), "a b", "c a b c", "x x x x"]
    texts += [
        f"{'x ' * repeats}{' '.join(map(str, range(30)))}" for repeats in (30, 31)
    ]
    docs = make_documents(
        spark, enumerate(texts + [row[1] for row in make_edge_case_documents()])
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = quality_rules.apply_quality_rules(
        docs, create_df(spark, LABELS_SCHEMA, [])
    )
    expected = run_table_sql(statements.RULE_STATISTICS, tmp_path, "documents")
    assert_same_rows(result.select(*expected[0]), expected)
    assert set(collect_values(result, "base_failed", "kept")) == {
        (False, True),
        (True, False),
    }


def test_forest_scores_outliers_high_and_identical_points_neutral():
    points = np.random.default_rng(1).normal(size=(1000, 3))
    forest = IsolationForest.grow(points, 100, 256, seed=1)
    inlier_score, outlier_score = forest.scores(np.array([[0, 0, 0], [5, -5, 5]]))
    assert inlier_score < 0.45 and outlier_score > 0.7
    constant_forest = IsolationForest.grow(np.ones((9, 2)), 10, 256, seed=1)
    assert np.allclose(constant_forest.scores(np.ones((1, 2))), 0.5)


def test_forest_scores_match_reference():
    def average_path_length(n_samples: int) -> float:
        harmonic = math.log(n_samples - 1) + 0.5772156649 if n_samples > 2 else 1
        return 2 * harmonic - 2 * (n_samples - 1) / n_samples if n_samples > 1 else 0

    def path_length(tree: int, point, node_samples: list, node: int = 1) -> float:
        feature = forest.feature[tree, node]
        threshold = forest.split[tree, node]
        if math.isnan(threshold):
            assert len(node_samples) == 1 or node >= 64
            return average_path_length(len(node_samples))
        is_right = bool(point[feature] > threshold)
        child_samples = [
            other for other in node_samples if (other[feature] > threshold) == is_right
        ]
        assert 0 < len(child_samples) < len(node_samples)
        return 1 + path_length(tree, point, child_samples, 2 * node + is_right)

    points = np.random.default_rng(2).normal(size=(70, 3))
    forest = IsolationForest.grow(points[:50], trees=9, tree_rows=50, seed=1)
    mean_lengths = [
        np.mean([path_length(tree, x, list(points[:50])) for tree in range(9)])
        for x in points
    ]
    assert forest.scores(points) == pytest.approx(
        [2 ** (-mean / average_path_length(50)) for mean in mean_lengths]
    )


def test_calibrated_threshold_generalizes_to_held_out_labels(spark, sample):
    docs, labels = (
        queries.read_corpus_table(spark, sample, name)
        for name in ("documents", "labels")
    )
    scored_df = quality_rules.apply_quality_rules(docs, labels.where("doc_id % 2 = 0"))
    held_out_pdf = (
        scored_df.where("NOT base_failed AND doc_id % 2 = 1")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert held_out_pdf.kept[held_out_pdf.quality == 1].mean() > 0.95
    assert held_out_pdf.kept[held_out_pdf.quality == 0].mean() < 0.2

    train_pdf = (
        scored_df.where("NOT base_failed AND doc_id % 2 = 0")
        .join(labels, "doc_id")
        .toPandas()
    )
    error_counts = [
        ((train_pdf.anomaly <= threshold) != train_pdf.quality).sum()
        for threshold in train_pdf.anomaly
    ]
    assert (train_pdf.kept != train_pdf.quality).sum() == min(error_counts)


def test_sample_statistics_match_reference_sql(spark, sample):
    expected = run_table_sql(statements.RULE_STATISTICS, sample, "documents")
    result = queries.rule_verdicts(spark, sample)
    assert_same_rows(result.select(*expected[0]), expected)
    assert result.where("kept AND base_failed").isEmpty()
