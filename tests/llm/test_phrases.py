"""Tests that sharded frequent phrase mining matches a brute-force count."""

import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, create_df, collect_values
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    make_prose,
    run_table_sql,
)
from touchline.llm import phrases, queries, statements

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
PHRASE_COUNTS_SCHEMA = "lang string, phrase string, count bigint, n bigint"


def count_all_phrases(rows, max_words: int) -> Counter:
    counts = Counter()
    for _, text, lang, *_ in rows:
        for segment in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, " ".join(words[start:end])
                    ] += 1
    return counts


def make_random_documents(count: int) -> list[tuple]:
    rng = random.Random(1)
    tokens = [*"a B c É é dd , \t \x0b \x1f \xa0 😀".split(" "), "a", "a"]
    langs = ["ka", "ka", "ka", None, "und", ""]
    return [
        (n, " ".join(rng.choices(tokens, k=40)), rng.choice(langs))
        for n in range(count)
    ]


@pytest.mark.parametrize(
    "min_count, max_words, shards, block_bytes",
    [(10, 3, 3, 4000), (2, 4, 7, 9000), (300, 2, 2, 99999)],
)
def test_frequent_phrases_match_brute_force(
    tight_spark, min_count, max_words, shards, block_bytes
):
    rows = (
        make_random_documents(200)
        + make_edge_case_documents()
        + [(n, "la " * 30, "ka") for n in range(100)]
    )
    docs = make_documents(tight_spark, rows)
    counts = count_all_phrases(rows, max_words)
    phrases_df = phrases.frequent_phrases(
        docs, min_count, max_words, shards, block_bytes
    )
    assert collect_values(phrases_df, "lang", "phrase", "count", "n") == sorted(
        (lang, phrase, count, counts[lang, ""])
        for (lang, phrase), count in counts.items()
        if phrase and count >= min_count
    )


def test_candidates_are_pruned_by_local_support_and_counted_exactly(spark):
    rows = [(n, make_prose(n, 200), "ka") for n in range(300)]
    counts = count_all_phrases(rows, 3)
    candidates = phrases.candidate_counts(make_documents(spark, rows), 10, 3, 3, 10_000)
    actual = {
        (lang, phrase): n
        for lang, phrase, n in collect_values(candidates, *candidates.columns)
    }
    assert actual.items() <= counts.items()
    assert {phrase for phrase, count in counts.items() if count >= 10} < actual.keys()
    assert len(actual) < len(counts) / 10


@given(st.lists(st.integers(1, 10**15), min_size=1, max_size=12), st.integers(1, 1000))
def test_phrase_below_all_local_supports_is_globally_infrequent(sizes, min_count):
    supports = phrases.local_supports(dict(enumerate(sizes)), min_count).values()
    assert sum(support - 1 for support in supports) < min_count <= sum(supports)


def test_ranking_handles_splits_subsumed_phrases_ties_and_int64_overflow(spark):
    large_count = 10**15 + 1
    counts = {"a": 40, "b": 40, "c": 20, "d": 21, "a b": 20, "b c": 20, "a b c": 10}
    counts |= {
        "b d": 21,
        "a b d": 10,
        "x": large_count,
        "y": large_count + 1,
        "x y": large_count,
        "é d": 21,
        "é": 40,
    }
    rows = [("ka", phrase, count, 7) for phrase, count in counts.items()]
    ranked_df = phrases.rank_collocations(
        create_df(spark, PHRASE_COUNTS_SCHEMA, rows), per_language=4
    )
    assert collect_values(ranked_df, "rank", "phrase", "a", "l", "r", "n", "score") == [
        (1, "x y", large_count, large_count, large_count + 1, 7, 999_999),
        (2, "b d", 21, 40, 21, 7, 525_000),
        (3, "é d", 21, 40, 21, 7, 525_000),
        (4, "a b c", 10, 40, 20, 7, 125_000),
    ]


def test_uses_earliest_split_when_floored_scores_tie(spark):
    counts = {"a": 9000, "b c": 9000, "a b": 9001, "c": 9001, "b": 9001, "a b c": 10}
    rows = [("ka", phrase, count, 1) for phrase, count in counts.items()]
    ranked_df = phrases.rank_collocations(create_df(spark, PHRASE_COUNTS_SCHEMA, rows))
    assert collect_values(ranked_df.filter("a = 10"), "l", "r", "score") == [
        (9000, 9000, 1)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " .\t!")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert phrases.rank_collocations(
        phrases.frequent_phrases(make_documents(spark, rows), 1)
    ).isEmpty()


def test_handles_long_segment_and_column_name_collisions(spark):
    docs = make_documents(spark, [(1, "to be " * 500_000), (2, "Be")]).selectExpr(
        "*",
        *(f"'mine' AS {name}" for name in ("block", "shard", "phrase", "count", "n")),
    )
    phrases_df = phrases.frequent_phrases(docs, max_words=2, block_bytes=2**20)
    assert collect_values(phrases_df, "phrase", "count") == [
        ("be", 500_001),
        ("be to", 499_999),
        ("to", 500_000),
        ("to be", 500_000),
    ]


def test_sample_collocations_match_reference_sql(spark, sample):
    expected = run_table_sql(statements.TOP_COLLOCATIONS, sample, "documents")
    assert len(expected) > 1000
    assert_same_rows(queries.top_collocations(spark, sample), expected)
