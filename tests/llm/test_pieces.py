"""Tests that token IDs match the SentencePiece library, with and without chunking."""

import random
import struct
from functools import reduce
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.helpers import assert_same_rows, create_df, collect_values
from tests.llm.corpus import make_documents, make_edge_case_documents, make_prose
from touchline.llm import pieces, queries
from touchline.llm.piece_lattice import Lattice


def make_unigram_model() -> bytes:
    """Build a serialized unigram model with a random score for each a/b string of length 1 to 4."""

    def encode_field(number: int, payload: bytes) -> bytes:
        return bytes([number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int = 1) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    rng = random.Random(1)
    vocab = [
        "▁",
        "▁a",
        *("".join(p) for size in range(1, 5) for p in product("ab", repeat=size)),
    ]
    vocab_pieces = (
        encode_piece(text, -len(text) - rng.randrange(1, 4096) / 4096) for text in vocab
    )
    normalizer_spec = encode_field(3, encode_field(1, b"identity") + b"\x20\x00")
    return b"".join(
        [encode_piece("<unk>", 0, piece_type=2), *vocab_pieces, normalizer_spec]
    )


@pytest.fixture(scope="module")
def model() -> bytes:
    return pieces.load_piece_model()


@pytest.fixture(scope="module")
def lattice(model) -> Lattice:
    return Lattice(model)


def encode_with_sentencepiece(model: bytes, rows: list[tuple]) -> list[dict]:
    processor = SentencePieceProcessor(model_proto=model)
    encoded = ((row[0], row[1] or "", processor.encode(row[1] or "")) for row in rows)
    return [
        {
            "doc_id": doc_id,
            "ids": ids,
            "n_tokens": len(ids),
            "round_trip": (processor.decode(ids) if ids else "") == text,
        }
        for doc_id, text, ids in encoded
    ]


@settings(deadline=None)
@given(st.lists(st.text() | st.text("ae t\n=-▁ж日本😀"), min_size=1))
def test_best_paths_match_sentencepiece(lattice, texts):
    actual = lattice.best_paths(lattice.model.normalize(texts))
    assert actual.to_pylist() == lattice.model.encode(texts)


def test_multilevel_scan_matches_sentencepiece(spark, model):
    rng = random.Random(1)
    long_word = "".join(rng.choices("aeinrst", k=3000))
    texts = [
        make_prose(1, 400),
        make_prose(2, 300, "py"),
        long_word,
        "a" * 1001,
        f"x{' ' * 333}y",
        "𝔸" * 99,
    ]
    rows = [*enumerate(texts), (None, "=" * 700), *make_edge_case_documents()[:-1]]
    result = pieces.encode(
        make_documents(spark, rows), model, giant_bytes=10, chunk_chars=70, fan_in=4
    )
    assert_same_rows(result, encode_with_sentencepiece(model, rows))


def test_chunked_unigram_encoding_has_optimal_score(spark):
    rng = random.Random(2)
    model = make_unigram_model()
    texts = [
        "".join(rng.choices("ab ", [20, 20, n], k=size))
        for n, size in enumerate((900, 400, 9))
    ]
    rows = list(enumerate([*texts, "a??b", f"ab{'?' * 60}ba"]))
    result = pieces.encode(
        make_documents(spark, rows), model, giant_bytes=10, chunk_chars=16, fan_in=8
    )
    get_score = SentencePieceProcessor(model_proto=model).get_score
    actual = collect_values(result, "doc_id", "ids", "round_trip")
    for (_, ids, round_trip), expected in zip(
        actual, encode_with_sentencepiece(model, rows), strict=True
    ):
        assert sum(get_score(ids)) == pytest.approx(
            sum(get_score(expected["ids"])), abs=1e-9
        )
        assert (ids.count(0), round_trip) == (
            expected["ids"].count(0),
            expected["round_trip"],
        )


def test_max_plus_is_associative_and_boundary_states_follow_best_path():
    a, b, c = matrices = list(np.random.default_rng(1).normal(size=(3, 4, 4)))
    matrix_product = reduce(pieces.max_plus, matrices)
    assert np.allclose(matrix_product, pieces.max_plus(a, pieces.max_plus(b, c)))
    states = pieces.boundary_states(matrices, 2, 1)
    assert sum(matrix[step] for matrix, step in zip(matrices, states)) == pytest.approx(
        matrix_product[2, 1]
    )


def test_decode_handles_null_empty_and_out_of_range_ids(spark, model, lattice):
    valid_ids = lattice.model.encode("żółw 😀")
    encoded_df = create_df(
        spark,
        "n int, ids array<int>",
        enumerate([valid_ids, None, [], [None, -1, 10**6]]),
    )
    texts = [
        text
        for _, text in collect_values(pieces.decode(encoded_df, model), "n", "text")
    ]
    assert texts == ["żółw 😀", None, "", lattice.model.decode([0, 0, 0])]


def test_sample_encodings_match_sentencepiece(spark, sample, model):
    rows = collect_values(
        queries.read_corpus_table(spark, sample, "documents"), "doc_id", "text"
    )
    assert_same_rows(
        queries.piece_encodings(spark, sample), encode_with_sentencepiece(model, rows)
    )


def test_decode_handles_column_name_collisions_and_empty_input(spark):
    model = pieces.load_piece_model()
    encoded_df = create_df(
        spark, "ids array<int>, text string, fields string", [([], "old", "mine")]
    )
    assert collect_values(pieces.decode(encoded_df, model), "text", "fields") == [
        ("", "mine")
    ]
    assert pieces.decode(create_df(spark, "ids array<int>", []), model).collect() == []


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        pieces.load_piece_model()
