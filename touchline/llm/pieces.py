"""SentencePiece encoding and decoding, with large documents encoded by a parallel prefix scan.

Encoding finds the best path through a lattice of pieces. A regular document is encoded as a single
chunk, without a shuffle. A large document is split into chunks that are distributed across tasks.
Each chunk yields a transfer matrix: the best score from every entry state to every exit state. The
max-plus product is associative, so an up-sweep combines the matrices in a tree and a down-sweep
resolves the best path's state at each chunk boundary. Each chunk is then backtracked independently.
"""

import math
import os
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    flatten,
    get,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
)

from touchline.llm.batches import text_slices
from touchline.llm.columns import document_key, sanitize_text, with_struct_fields
from touchline.llm.piece_lattice import Chunk, Lattice
from touchline.operators.groups import repeat_rows
from touchline.scratch import materialize

_DEFAULT_MODEL = "piece_bpe_32k.model"
_MATRIX_TYPE = "array<array<double>>"


def load_piece_model(path: str | Path | None = None) -> bytes:
    """Read a unigram or BPE ``.model`` file, defaulting to the one in ``TOKENIZER_DIR``."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a model, or set TOKENIZER_DIR to the folder of {_DEFAULT_MODEL}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)).read_bytes()


def _decode_ids(
    model: sentencepiece.SentencePieceProcessor, id_lists: pa.ListArray
) -> list[str]:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < model.get_piece_size()), ids, model.unk_id())
    ends = np.cumsum(id_lists.value_lengths().fill_null(0))
    return [
        model.decode(ids[start:end].tolist()) if end > start else ""
        for start, end in pairwise([0, *ends])
    ]


def _iter_slices_with_lattice(
    model: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[Lattice, pa.RecordBatch]]:
    """Yield slices of a partition's batches with a shared, lazily initialized lattice."""
    lattice = None
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            lattice = lattice or Lattice(model)
            yield lattice, batch[row_slice]


def _encode_whole(
    model: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for lattice, batch in _iter_slices_with_lattice(model, batches):
        texts = batch["text"].to_pylist()
        ids = lattice.best_paths(lattice.model.normalize(texts))
        round_trip = [
            text == decoded
            for text, decoded in zip(texts, _decode_ids(lattice.model, ids))
        ]
        yield pa.record_batch(
            [batch["doc_id"], ids, round_trip], ["doc_id", "ids", "round_trip"]
        )


def _split_into_chunks(
    model: bytes, chunk_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for lattice, batch in _iter_slices_with_lattice(model, batches):
        margin = lattice.longest
        for key, text in zip(
            batch["key"], lattice.model.normalize(batch["text"].to_pylist())
        ):
            # Evenly sized chunks of at least two margins keep entry and exit states disjoint.
            n_chunks = math.ceil(len(text) / max(chunk_chars, 4 * margin)) or 1
            offsets = [len(text) * index // n_chunks for index in range(n_chunks + 1)]
            chunks = [
                Chunk(
                    text[max(start - margin, 0) : start],
                    text[start:end],
                    text[end : end + margin],
                )
                for start, end in pairwise(offsets)
            ]
            columns = [
                pa.repeat(key, n_chunks),
                np.arange(n_chunks),
                *map(list, zip(*chunks)),
            ]
            yield pa.record_batch(columns, ["key", "index", *Chunk._fields])


def _to_chunks(batch: pa.RecordBatch) -> list[Chunk]:
    return list(map(Chunk, *(batch[name].to_pylist() for name in Chunk._fields)))


def _add_transfer_matrices(
    model: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for lattice, batch in _iter_slices_with_lattice(model, batches):
        matrices = lattice.transfer_matrices(_to_chunks(batch))
        yield batch.append_column(
            "matrix", pa.array([list(matrix) for matrix in matrices])
        )


def _trace_chunks(
    model: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for lattice, batch in _iter_slices_with_lattice(model, batches):
        ids = lattice.chunk_paths(
            _to_chunks(batch), batch["entry"].to_pylist(), batch["exit"].to_pylist()
        )
        yield batch.select(["key", "count", "index"]).append_column("ids", ids)


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the matrix product in the (max, +) semiring."""
    return (left[:, :, None] + right).max(axis=1)


def boundary_states(
    matrices: list[np.ndarray], entry: int, exit_: int
) -> list[tuple[int, int]]:
    """Return each matrix's entry and exit states on the best path from ``entry`` to ``exit_``."""
    scores, backpointers = matrices[0][entry], []
    for matrix in matrices[1:]:
        backpointers.append((scores[:, None] + matrix).argmax(axis=0))
        scores = max_plus(scores[None], matrix)[0]
    states = [exit_]
    for predecessors in reversed(backpointers):
        states.append(int(predecessors[states[-1]]))
    return list(pairwise([entry, *reversed(states)]))


def _iter_matrix_runs(runs: pa.Array) -> Iterator[list[np.ndarray]]:
    return ([np.array(matrix) for matrix in run.as_py()] for run in runs)


def _max_plus_products(runs: pa.Array) -> pa.Array:
    return pa.array([list(reduce(max_plus, run)) for run in _iter_matrix_runs(runs)])


def _inner_states(runs: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
    states = map(
        boundary_states, _iter_matrix_runs(runs), entries.to_pylist(), exits.to_pylist()
    )
    return pa.array(
        list(states), pa.list_(pa.struct({"entry": pa.int32(), "exit": pa.int32()}))
    )


def _collect_ordered(column: str) -> Column:
    return sort_array(collect_list(struct("index", column)))[column]


def _prefix_scan(nodes: DataFrame, last_index: int, fan_in: int) -> DataFrame:
    """Compute each matrix's ``entry`` and ``exit`` states, by document ``key`` and ``index``."""
    runs = nodes.groupBy("key", expr(f"index div {fan_in} AS parent")).agg(
        _collect_ordered("matrix")
    )
    runs = runs.toDF("key", "index", "matrices")
    if last_index < fan_in:
        run_states = runs.withColumns({"entry": lit(0), "exit": lit(0)})
    else:
        product = arrow_udf(_max_plus_products, _MATRIX_TYPE)("matrices")
        parents = materialize(runs.select("key", "index", product.alias("matrix")))
        run_states = runs.join(
            _prefix_scan(parents, last_index // fan_in, fan_in), ["key", "index"]
        )
    backtrack_udf = arrow_udf(_inner_states, "array<struct<entry int, exit int>>")
    states = backtrack_udf("matrices", "entry", "exit")
    children = run_states.select(
        "key", "index", posexplode(states).alias("place", "states")
    )
    return children.selectExpr("key", f"index * {fan_in} + place AS index", "states.*")


def _encode_by_scan(
    docs: DataFrame, model: bytes, chunk_chars: int, fan_in: int
) -> DataFrame:
    keyed_docs = docs.select(document_key().alias("key"), "text")
    key_ddl = f"key {keyed_docs.schema['key'].dataType.simpleString()}"
    chunk_schema = f"{key_ddl}, index bigint, before string, text string, after string"
    # The groupBy distributes a document's chunks across tasks and deduplicates identical chunks.
    chunks = materialize(
        keyed_docs.mapInArrow(
            partial(_split_into_chunks, model, chunk_chars), chunk_schema
        )
        .groupBy("key", "index", *Chunk._fields)
        .count()
        .mapInArrow(
            partial(_add_transfer_matrices, model),
            f"{chunk_schema}, count bigint, matrix {_MATRIX_TYPE}",
        )
    )
    states = _prefix_scan(chunks, chunks.agg(F.max("index")).first()[0] or 0, fan_in)
    encoded = (
        chunks.drop("matrix")
        .join(states, ["key", "index"])
        .mapInArrow(
            partial(_trace_chunks, model),
            f"{key_ddl}, count bigint, index bigint, ids array<int>",
        )
        .groupBy("key", "count")
        .agg(flatten(_collect_ordered("ids")).alias("ids"))
        .withColumn("doc_id", col("key.doc_id"))
    )
    with_round_trip = decode(encoded, model).withColumn(
        "round_trip", document_key() == col("key")
    )
    return repeat_rows(with_round_trip.drop("key", "text"), "count").drop("count")


def _merge_unknown(model: bytes) -> Column:
    """Collapse consecutive unknown tokens in ``ids``; a no-op for models with byte fallback."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = col("ids")
    if processor.is_byte(processor.piece_to_id("<0x00>")):
        return ids
    unk_id = processor.unk_id()
    return F.filter(
        ids, lambda x, i: (x != unk_id) | ~get(ids, i - 1).eqNullSafe(unk_id)
    )


def encode(
    docs: DataFrame,
    model: bytes,
    giant_bytes: int = 2**15,
    chunk_chars: int = 2**13,
    fan_in: int = 64,
) -> DataFrame:
    """Encode each ``text`` into SentencePiece token ids, without truncation.

    Returns one row per input row: ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``, which is
    true if the ids decode to the original text. It is false if normalization changes the text or
    the text contains the model's whitespace marker. Texts larger than ``giant_bytes`` are split
    into chunks of up to ``chunk_chars``, whose transfer matrices are combined ``fan_in`` at a time.
    These settings do not affect the ids.

    Null and empty texts produce no ids. Within a chunk, unigram ties go to the longer piece.
    Duplicate rows and rows with a null or duplicate ``doc_id`` are all preserved, each with the ids
    of its own text. Other columns are ignored, and empty input produces empty output.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    is_large = octet_length("text") > giant_bytes
    output_schema = f"doc_id {texts.dtypes[0][1]}, ids array<int>, round_trip boolean"
    small_encoded = texts.filter(~is_large).mapInArrow(
        partial(_encode_whole, model), output_schema
    )
    large_encoded = _encode_by_scan(texts.filter(is_large), model, chunk_chars, fan_in)
    encoded = small_encoded.unionByName(large_encoded).withColumn(
        "ids", _merge_unknown(model)
    )
    return encoded.select(
        "doc_id", "ids", size("ids").cast("bigint").alias("n_tokens"), "round_trip"
    )


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode each row's ``ids`` into ``text`` without a shuffle, preserving other columns.

    A null list decodes to null and an empty list to an empty string. Null and out-of-vocabulary ids
    are treated as the unknown token.
    """

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = None
        for id_lists in batches:
            processor = processor or sentencepiece.SentencePieceProcessor(
                model_proto=model
            )
            yield pa.array(
                _decode_ids(processor, id_lists), pa.string(), mask=id_lists.is_null()
            )

    return with_struct_fields(encoded, struct(decode_batches("ids").alias("text")))
