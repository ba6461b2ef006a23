"""Tests that the factorization machine learns term interactions and flags held-out toxic documents."""

import math
import random
import re
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import create_df, read_table_rows, collect_values
from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_documents,
    make_edge_case_documents,
    make_prose,
)
from touchline.llm import queries, toxicity
from touchline.llm.factorization import FactorizationMachine


def reference_buckets(text: str) -> set[int]:
    def hash_term(term: str, is_word: bool) -> int:
        base = 0x9E3779B97F4A7C15
        value = (
            sum(ord(char) * base**i for i, char in enumerate(term)) + is_word
        ) % 2**64
        return (value ^ value >> 29) * base % 2**64 >> 33

    words = set(re.findall(r"[^\W_]+", text.lower()))
    prefixes = {
        word[:length] for word in words for length in (4, 5, 6) if len(word) >= length
    }
    return {hash_term(word, True) for word in words} | {
        hash_term(prefix, False) for prefix in prefixes
    }


def test_scores_match_explicit_linear_and_pairwise_terms(spark):
    texts = [make_prose(n, 30) for n in range(20)] + [
        row[1] for row in make_edge_case_documents()
    ]
    texts.append(f"{'ka_ri ' * 200_000}{texts[0]}")
    buckets = sorted(reference_buckets(" ".join(texts[:3]) + " İß éa"))
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.1, len(buckets))
    factors = rng.normal(0, 0.05, (len(buckets), 3))
    fm = FactorizationMachine(np.array([0.3]), weights, factors)

    def reference_score(text: str | None) -> float:
        indices = [
            buckets.index(bucket)
            for bucket in reference_buckets(text or "") & set(buckets)
        ]
        interactions = sum(factors[a] @ factors[b] for a, b in combinations(indices, 2))
        return 1 / (1 + math.exp(-0.3 - sum(weights[indices]) - interactions))

    model = toxicity.ToxicityModel(np.array(buckets), fm)
    scored_df = toxicity.score_toxicity(make_documents(spark, enumerate(texts)), model)
    scores = [score for _, score in collect_values(scored_df, "doc_id", "score")]
    assert scores == pytest.approx([reference_score(text) for text in texts])


def test_terms_ignore_case_position_and_punctuation():
    texts = pa.array(["ŻÓŁWIE ab", "", "“ab”, żółwie!", "żółwiom"])
    ((row_indices, hashes),) = toxicity.hashed_terms(texts)
    first, empty, second, inflected = (set(hashes[row_indices == i]) for i in range(4))
    assert first == second and len(first) == 5 and not empty
    assert len(first & inflected) == 2


def test_score_at_threshold_is_classified_as_toxic(spark):
    zero_weight_fm = FactorizationMachine(np.zeros(1), np.zeros(0), np.zeros((0, 8)))
    model = toxicity.ToxicityModel(np.zeros(0), zero_weight_fm)
    docs = make_documents(spark, [(1, "a")])
    assert collect_values(
        toxicity.score_toxicity(docs, model), "score", "predicted"
    ) == [(0.5, 1)]
    assert toxicity.drop_toxic(docs, model).isEmpty()


def test_rare_term_interactions_require_latent_factors(spark, data_dir):
    # All injected words are made up. About 5% of texts get a word pair; half the rest get a toxic term.
    rng = random.Random(1)
    rows = []
    labels = []
    pair_labels = {}
    for n, row in enumerate(read_table_rows(data_dir / "sf0.1", "documents")):
        adjective = rng.randrange(2)
        noun = rng.randrange(2)
        injected_words, is_toxic = ["blargh"] * noun, noun
        if rng.random() < 0.05:
            injected_words = [("grubby", "shiny")[adjective], ("zorbs", "quins")[noun]]
            is_toxic = pair_labels[n] = int(adjective == noun)
        words = row["text"].split(" ")
        for word in injected_words:
            words.insert(rng.randrange(len(words) + 1), word)
        rows.append((n, " ".join(words)))
        labels.append((n, 1, is_toxic))
    docs = make_documents(spark, rows)
    train_labels = create_df(spark, LABELS_SCHEMA, labels[:7000])
    held_out_df = make_documents(spark, [rows[n] for n in pair_labels if n >= 7000])

    def evaluate_accuracy(rank: int) -> float:
        scored_df = toxicity.score_toxicity(
            held_out_df, toxicity.fit_toxicity(docs, train_labels, rank=rank)
        )
        predictions = collect_values(scored_df, "doc_id", "predicted")
        return np.mean([predicted == pair_labels[n] for n, predicted in predictions])

    assert evaluate_accuracy(rank=0) < 0.65 and evaluate_accuracy(rank=8) > 0.95


def test_vocabulary_size_is_limited_only_by_max_fit_bytes(spark):
    # The toxic terms are made up: each of the 3,000 words appears in three toxic texts.
    words = [
        "".join(letters) for letters in product("abcdefghijklmnopqrstuvwxy", repeat=3)
    ]
    rows = [(n, words[n // 3] + "!" * (n % 3)) for n in range(45_000)]
    docs = make_documents(spark, rows)
    labels = create_df(spark, LABELS_SCHEMA, [(n, 1, int(n < 9000)) for n, _ in rows])
    assert len(toxicity.fit_toxicity(docs, labels).buckets) >= 3000
    assert len(toxicity.fit_toxicity(docs, labels, max_fit_bytes=100).buckets) < 20


def test_learns_toxic_pairs_of_individually_neutral_words(spark):
    # The words are made up: only "grubby" with "zorbs" and "shiny" with "quins" are toxic.
    rng, rows, labels = random.Random(1), [], []
    for n in range(1200):
        adjective = rng.randrange(2)
        noun = rng.randrange(2)
        words = (
            ("grubby", "shiny")[adjective],
            make_prose(n, 12),
            ("zorbs", "quins")[noun],
        )
        rows.append((n, " ".join(words)))
        labels.append((n, 1, int(adjective == noun)))
    filler = "unheard " * 300_000
    rows += [(1200, f"grubby {filler} zorbs"), (1201, f"grubby {filler} quins")]
    docs = make_documents(spark, rows)
    train_labels = create_df(spark, LABELS_SCHEMA, labels[:1000])

    model = toxicity.fit_toxicity(docs, train_labels, max_fit_rows=900)
    scored_df = toxicity.score_toxicity(docs.where("doc_id >= 1000"), model)
    *held_out, long_toxic, long_clean = collect_values(scored_df, "doc_id", "predicted")
    assert np.mean([predicted == labels[n][2] for n, predicted in held_out]) > 0.97
    assert (long_toxic[1], long_clean[1]) == (1, 0)

    refit_model = toxicity.fit_toxicity(
        docs.repartition(5), train_labels.repartition(2), max_fit_rows=900
    )
    assert np.array_equal(refit_model.machine.factors, model.machine.factors)


def test_predicts_non_toxic_without_valid_labels(spark):
    docs = make_documents(spark, [(1, "a b"), (2, None), (3, ""), (None, "a")])
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(1, 1, 0), (1, 1, 1), (2, 1, None), (None, 1, 1), (8, 1, 1)],
    )
    scores = collect_values(
        toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)), "score"
    )
    assert len(scores) == 4 and 0 < scores[0] == scores[-1] < 0.5


def test_recall_and_false_positive_rate_on_held_out_sample(spark, data_dir):
    tables_dir = str(data_dir / "sf0.1")
    labels = queries.read_corpus_table(spark, tables_dir, "labels")
    held_out_df = queries.toxicity_scores(spark, tables_dir).where("held_out")
    held_out_pdf = held_out_df.join(labels, "doc_id").toPandas()
    assert (
        held_out_pdf.score.between(0, 1).all()
        and (held_out_pdf.predicted == (held_out_pdf.score >= 0.5)).all()
    )
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.85
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() < 0.01
