"""Tests that duplicate line chunks are removed at any position and all other text is preserved."""

from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, read_table_rows, collect_values
from tests.llm.corpus import (
    make_documents,
    make_lines,
    make_edge_case_documents,
    make_prose,
)
from touchline.llm import line_chunks, queries
from touchline.llm.line_chunks import chunk_spans, remove_repeated_chunks

PASSAGE = make_lines("shared", 40)


def chunks(text_lines: list[str], min_lines: int = 2) -> list[bytes]:
    text = "\n".join(text_lines).encode()
    return [text[start:end] for start, end, _ in chunk_spans(text, 2, min_lines, None)]


@given(st.integers(), st.integers(0, 9), st.integers(2, 4))
def test_chunks_cover_text_and_are_shift_resistant(seed, shift, min_lines):
    lines = make_lines(seed, 60)
    base_chunks = chunks(lines, min_lines)
    assert b"\n".join(base_chunks).decode() == "\n".join(lines)
    assert min(chunk.count(b"\n") for chunk in base_chunks) >= min_lines - 1
    assert set(base_chunks[2:-1]) <= set(
        chunks([*make_lines("a", shift), *lines, *make_lines("b", 3)], min_lines)
    )


def brute_force_dedup(rows: list[tuple]) -> list[dict]:
    """Deduplicate lines in document order, tracking the first occurrence of each adjacent pair."""
    first_seen, result = {}, []
    for doc_id, text in sorted(rows):
        lines, duplicate_indices = text.split("\n"), set()
        for i, pair in enumerate(pairwise(lines)):
            if first_seen.setdefault(pair, (doc_id, i)) < (doc_id, i - 1):
                duplicate_indices |= {i, i + 1}
        retained_lines = (
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
        result.append({"doc_id": doc_id, "text": "\n".join(retained_lines)})
    return result


def test_frequent_passage_is_kept_only_in_first_document(tight_spark):
    rows = [
        (n, "\n".join([*make_lines(n, 2 + n % 7), *PASSAGE, *make_lines(-n - 1, 3)]))
        for n in range(30)
    ]
    rows += [
        (n, "\n".join(make_lines(n % 50, 12) * (1 + n % 2))) for n in range(30, 90)
    ]
    result = remove_repeated_chunks(make_documents(tight_spark, rows[::-1])).toArrow()
    assert_same_rows(
        result.select(["doc_id", "text"]).to_pylist(), brute_force_dedup(rows)
    )
    first, *rest = result.sort_by("doc_id").to_pylist()[:30]
    assert (first["text"], first["removed_chunks"]) == (rows[0][1], 0)
    assert all(row["removed_lines"] == 40 for row in rest)


def test_chunks_remove_most_of_passage_and_windows_remove_boundary_lines(spark):
    long_line = make_prose("a single line", 80)
    texts = [
        [*make_lines(n, 2 + n), *PASSAGE, *make_lines(-n - 1, 3), long_line]
        for n in range(6)
    ]
    result = remove_repeated_chunks(
        make_documents(spark, enumerate(map("\n".join, texts)))
    )
    seen, expected = set(chunks(texts[0])), [(0, 0, 0)]
    for n, text in enumerate(texts[1:], 1):
        lines_by_chunks = sum(
            chunk.count(b"\n") + 1 for chunk in chunks(text) if chunk in seen
        )
        assert lines_by_chunks >= 30
        expected.append((n, lines_by_chunks, 40 - lines_by_chunks))
        seen |= set(chunks(text))
    assert (
        collect_values(result, "doc_id", "lines_by_chunks", "lines_by_windows")
        == expected
    )


def test_matches_brute_force_on_sample_data(spark, sample):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample, "documents")
    ]
    assert all(line.strip() for _, text in rows for line in text.split("\n"))
    result = queries.deduplicated_lines(spark, sample)
    assert_same_rows(result.select("doc_id", "text"), brute_force_dedup(rows))


@pytest.mark.parametrize("min_lines", [2, 3])
def test_short_duplicate_passages_are_fully_removed_regardless_of_context(
    spark, min_lines
):
    passages = [make_lines(f"short {length}", length) for length in range(1, 9)]
    passages.append([make_prose(f"wrapped {n}", 25) for n in range(3)])
    rows, expected = [], []
    for passage in passages:
        for occurrence in range(21):
            n = len(rows)
            prefix = make_lines(f"above {n}", occurrence % 5)
            suffix = make_lines(f"below {n}", occurrence % 4)
            is_removed = occurrence > 0 and len(passage) >= min_lines
            rows.append((n, "\n".join(prefix + passage + suffix)))
            text = "\n".join(prefix + suffix) if is_removed else rows[-1][1]
            expected.append((n, text, int(is_removed), len(passage) * is_removed))
    result = remove_repeated_chunks(make_documents(spark, rows), min_lines=min_lines)
    assert (
        collect_values(result, "doc_id", "text", "removed_chunks", "removed_lines")
        == expected
    )


def test_removes_overlapping_duplicates_and_keeps_first_occurrence(spark):
    long_line = make_prose("longer", 51)
    cases = [
        (1, "a\nb", "a\nb", 0),
        (2, "b\n\nc", "b\n\nc", 0),
        (3, "x\na\nb\n\nc\ny", "x\ny", 4),
        (4, f"d\n{long_line}\ne", f"d\n{long_line}\ne", 0),
        (5, f"z\nd\n{long_line}\ne", "z", 3),
        (6, "f\nf\nf", "f\nf\nf", 0),
        (7, "g\ng\ng\ng\ng", "g\ng", 3),
        (8, "f\nf\nf", "", 3),
    ]
    result = remove_repeated_chunks(make_documents(spark, [case[:2] for case in cases]))
    expected = [
        (doc_id, text, removed_lines) for doc_id, _, text, removed_lines in cases
    ]
    assert collect_values(result, "doc_id", "text", "removed_lines") == expected


def test_handles_single_lines_blank_lines_and_edge_case_rows(spark):
    threshold_line = make_prose("fifty", 50)
    long_line = make_prose("longer", 51)
    cases = [
        (
            1,
            f"Menu\n{threshold_line}\n{long_line}",
            f"Menu\n{threshold_line}\n{long_line}",
        ),
        (
            2,
            f"x\n{long_line}\nMenu\ny\n{threshold_line}",
            f"x\nMenu\ny\n{threshold_line}",
        ),
        (3, f"z\n{long_line}", "z"),
        (4, "żółć\r\n\nb", "żółć\r\n\nb"),
        (5, "żółć\r\n\nb", ""),
        (6, "żółć\n\nb", "żółć\n\nb"),
        (None, "żółć\n\nb", ""),
        (7, "Menu", "Menu"),
        *((doc_id, text, text) for doc_id, text, *_ in make_edge_case_documents()),
    ]
    docs = make_documents(spark, [case[:2] for case in cases])
    result = remove_repeated_chunks(docs, passage_words=50)
    expected = [{"doc_id": doc_id, "text": text} for doc_id, _, text in cases]
    assert_same_rows(result.select("doc_id", "text"), expected)


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_digest", lambda _: 0)
    result = remove_repeated_chunks(
        make_documents(spark, [(1, "a\nb"), (2, "c\nd"), (3, "a\nb")])
    )
    assert collect_values(result, "doc_id", "text") == [
        (1, "a\nb"),
        (2, "c\nd"),
        (3, ""),
    ]


def test_rejects_min_lines_below_two(spark):
    with pytest.raises(ValueError, match="min_lines"):
        remove_repeated_chunks(make_documents(spark, []), min_lines=1)
