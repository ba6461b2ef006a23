"""Batched Viterbi search over the lattice of a SentencePiece vocabulary.

A path is a sequence of pieces that concatenate to the text, and its score is the sum of its
transition scores. In a unigram model, a transition takes the score of its piece. A BPE model has no
such scores, but its encoding is the only path on which every adjacent pair, encoded in isolation,
yields the same two pieces. All other transitions score negative infinity, so the same max-plus
recurrence handles both model types.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from touchline.llm.batches import lengths_to_offsets, code_points, slice_by_size

_NO_PIECE = -1
# A Unicode noncharacter, usable as a separator because no piece contains it.
_BARRIER = "\U0010ffff"
_PAIR_SLOTS = 4_194_301
_CHARS_PER_BATCH = 2**18
_MEMORY_BYTES = 2**24


class State(NamedTuple):
    """The piece covering the last character before a boundary, and its length on each side."""

    piece: int
    behind: int
    ahead: int


class Chunk(NamedTuple):
    """A span of normalised text, with context of the maximum piece length on each side."""

    before: str
    text: str
    after: str


def _pair_slots(chars: np.ndarray) -> np.ndarray:
    return (chars[:-1] * np.uint32(65_599) + chars[1:]) % np.uint32(_PAIR_SLOTS)


def _is_unigram(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


class Lattice:
    """The vocabulary of a serialised unigram or BPE model, indexed for Viterbi search."""

    def __init__(self, model_proto: bytes):
        model = self.model = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto
        )
        piece_ids = list(range(model.get_piece_size()))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        is_special = np.any([check(piece_ids) for check in special_checks], axis=0)
        self._pieces = model.id_to_piece(piece_ids)
        self._ids = {
            self._pieces[piece]: piece for piece in np.flatnonzero(~is_special).tolist()
        }
        self._unknown = model.unk_id()
        self._unigram = _is_unigram(model)
        self._bytes = [
            piece
            for piece in np.flatnonzero(is_special).tolist()
            if model.is_byte(piece)
        ]
        self._scores = np.array(model.get_score(piece_ids))
        self._scores[self._unknown] = self._scores.min() - 10
        self._lengths = np.where(is_special, 1, list(map(len, self._pieces)))
        self.longest = int(self._lengths.max())
        # Bounded caches: piece pairs with a validity bit, and the best paths of solved segments.
        self._verdicts = np.full(_PAIR_SLOTS, np.iinfo(np.int64).max)
        self._solved = pa.array([], pa.large_binary())
        self._paths = pa.array([], pa.list_(pa.int32()))

        # A trie stored as an index of (parent, character) keys. A node id is its key's position + 1.
        nodes = {"": 0}
        for piece in self._ids:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        self._edges = pd.Index(
            [nodes[prefix[:-1]] << 21 | ord(prefix[-1]) for prefix in nodes if prefix]
        )
        self._piece_at = np.array(
            [self._ids.get(prefix, _NO_PIECE) for prefix in nodes]
        )
        self._inside_piece = np.zeros(_PAIR_SLOTS, bool)
        bigrams, _ = code_points([prefix[-2:] for prefix in nodes if len(prefix) > 1])
        self._inside_piece[_pair_slots(bigrams)[::2]] = True

    def _survive_merging(self, pair_keys: np.ndarray) -> list[bool]:
        """Check whether each piece pair round-trips when encoded between two separators."""
        id_pairs = np.stack(np.divmod(pair_keys, len(self._pieces)), axis=1).tolist()
        expected = [
            [piece for piece in pair if piece not in (_NO_PIECE, self._unknown)]
            for pair in id_pairs
        ]
        texts = [
            "".join([_BARRIER, *map(self._pieces.__getitem__, pair), _BARRIER])
            for pair in expected
        ]
        prefix_len = len(self.model.encode(_BARRIER))
        suffix_len = len(_BARRIER.encode()) if self._bytes else 1
        encoded = self.model.encode(texts, num_threads=1)
        return [
            actual[prefix_len:-suffix_len] == pair
            for actual, pair in zip(encoded, expected)
        ]

    def _steps(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the element-wise transition scores from ``prev_pieces`` to ``pieces``."""
        if self._unigram:
            return self._scores[pieces]
        pair_keys = prev_pieces * len(self._pieces) + pieces
        cached = self._verdicts[pair_keys % _PAIR_SLOTS]
        if (is_miss := cached >> 1 != pair_keys).any():
            new_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
            new_entries = self._verdicts[new_keys % _PAIR_SLOTS] = (
                new_keys << 1 | self._survive_merging(new_keys)
            )
            cached[is_miss] = new_entries[inverse]
        return np.where(cached & 1, -1.0, -np.inf)

    def _cuts(self, chars: np.ndarray) -> np.ndarray:
        """Find split points shared by all paths: no piece contains the bigram that spans them."""
        return np.flatnonzero(~self._inside_piece[_pair_slots(chars)]) + 1

    def _matches(
        self, chars: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last character's index and the id of every matching piece, shortest first."""
        positions = np.arange(len(chars))
        nodes = np.zeros(len(chars), np.int64)
        ends = []
        matched_ids = []
        while len(positions):
            nodes = self._edges.get_indexer(nodes << 21 | chars[positions]) + 1
            pieces = self._piece_at[nodes]
            if not matched_ids:
                pieces[pieces < 0] = self._unknown
            ends.append(positions[pieces >= 0])
            matched_ids.append(pieces[pieces >= 0])
            is_active = (nodes > 0) & (positions + 1 < limits[positions])
            positions = positions[is_active] + 1
            nodes = nodes[is_active]
        return np.concatenate(ends), np.concatenate(matched_ids)

    def _forward(
        self, chars: np.ndarray, offsets: np.ndarray, entry_pieces: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and last piece of the best path to each character of each segment.

        This is the Viterbi forward pass. All segments advance together, one character at a time.
        """
        n_chars = len(chars)
        segment_ids = np.repeat(np.arange(len(entry_pieces)), np.diff(offsets))
        ends, pieces = self._matches(chars, offsets[segment_ids + 1])
        relative_ends = (np.arange(n_chars) - offsets[segment_ids])[ends]
        # Each segment's initial state is stored after the per-character entries.
        lengths = self._lengths[pieces]
        origins = np.where(
            lengths > relative_ends, n_chars + segment_ids[ends], ends - lengths
        )
        best_scores = np.concatenate(
            [np.full(n_chars, -np.inf), np.zeros(len(entry_pieces))]
        )
        last_pieces = np.concatenate([np.full(n_chars, _NO_PIECE), entry_pieces])

        edge_order = np.argsort(
            relative_ends.astype(np.min_scalar_type(relative_ends.max())), kind="stable"
        )
        for edges in np.split(edge_order, np.cumsum(np.bincount(relative_ends))[:-1]):
            origin = origins[edges]
            piece = pieces[edges]
            end = ends[edges]
            scores = best_scores[origin] + self._steps(last_pieces[origin], piece)
            np.maximum.at(best_scores, end, scores)
            # Ties go to the longest piece because it is assigned last.
            is_best = scores == best_scores[end]
            last_pieces[end[is_best]] = piece[is_best]
        return best_scores[:n_chars], last_pieces[:n_chars]

    def _trace_back(self, segments: pa.Array) -> pa.Array:
        """Return the piece ids on the best path through each UTF-32 segment between split points."""
        offsets = lengths_to_offsets(pc.binary_length(segments).to_numpy() // 4)
        chars = np.frombuffer(
            pa.concat_arrays([segments]).buffers()[2], np.uint32, offsets[-1]
        )
        _, last_pieces = self._forward(
            chars, offsets, np.full(len(segments), _NO_PIECE)
        )
        token_counts = np.zeros(len(chars), np.int64)
        starts = offsets[:-1]
        positions = offsets[1:] - 1
        while len(positions):
            token_counts[positions] = 1
            positions = positions - self._lengths[last_pieces[positions]]
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )

        needs_fallback = (
            (last_pieces == self._unknown) & (token_counts > 0) & bool(self._bytes)
        )
        token_counts[needs_fallback] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], chars[needs_fallback], "right"
        )
        ids = np.repeat(last_pieces, token_counts).astype(np.int32)
        fallback_bytes = chars[needs_fallback].tobytes().decode("utf-32-le").encode()
        ids[np.repeat(needs_fallback, token_counts)] = [
            self._bytes[byte] for byte in fallback_bytes
        ]
        return pa.ListArray.from_arrays(lengths_to_offsets(token_counts)[offsets], ids)

    def _solve(self, unique_segments: pa.Array) -> pa.Array:
        """Return each segment's best path, calling ``_trace_back`` only for cache misses."""
        segment_indices = pc.index_in(self._solved, unique_segments)
        path_indices = np.full(len(unique_segments), -1)
        path_indices[segment_indices.drop_null()] = np.flatnonzero(
            segment_indices.is_valid()
        )
        uncached = unique_segments.filter(path_indices < 0)
        path_indices[path_indices < 0] = len(self._solved) + np.arange(len(uncached))
        slices = slice_by_size(
            pc.binary_length(uncached).to_numpy() // 4, _CHARS_PER_BATCH
        )
        paths = pa.concat_arrays(
            [
                self._paths,
                *(self._trace_back(uncached[batch_slice]) for batch_slice in slices),
            ]
        )
        if self._solved.nbytes < _MEMORY_BYTES:
            self._solved, self._paths = (
                pa.concat_arrays([self._solved, uncached]),
                paths,
            )
        return paths.take(path_indices)

    def best_paths(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each normalised text as piece ids, solving each distinct segment only once."""
        chars, offsets = code_points(texts)
        is_split = np.zeros(len(chars) + 1, bool)
        is_split[self._cuts(chars)] = is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        buffers = [None, pa.py_buffer(4 * splits), pa.py_buffer(chars)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(splits) - 1, buffers)
        dict_encoded = segments.dictionary_encode()
        paths = self._solve(dict_encoded.dictionary).take(dict_encoded.indices)
        token_offsets = paths.offsets.take(np.searchsorted(splits, offsets))
        return pa.ListArray.from_arrays(token_offsets, paths.values)

    def states(self, before: str, after: str) -> list[State]:
        """List the possible states at the boundary between two texts, in a deterministic order."""
        if not before or not after:
            return [State(_NO_PIECE, 0, 0)]
        boundary_states = (
            [] if before[-1] in self._ids else [State(self._unknown, 1, 0)]
        )
        for n_before in range(1, min(len(before), self.longest) + 1):
            for n_after in range(min(len(after), self.longest - n_before) + 1):
                if (piece := before[-n_before:] + after[:n_after]) in self._ids:
                    boundary_states.append(State(self._ids[piece], n_before, n_after))
        return boundary_states

    def _abridged(self, text: str) -> str:
        """Collapse the text between the outermost split points, which affects all paths equally."""
        splits = self._cuts(code_points([text])[0])
        splits = splits[(splits >= self.longest) & (splits < len(text) - self.longest)]
        return (
            text[: splits[0]] + _BARRIER + text[splits[-1] :]
            if len(splits)
            else text or _BARRIER
        )

    def transfer_matrices(self, chunks: Sequence[Chunk]) -> list[np.ndarray]:
        """Return each chunk's best scores from entry to exit states, up to an additive constant."""
        runs_by_chunk = []
        for before, text, _ in chunks:
            collapsed = self._abridged(text)
            runs_by_chunk.append(
                [(collapsed, entry) for entry in self.states(before, text)]
            )

        unique_runs = list(dict.fromkeys(run for runs in runs_by_chunk for run in runs))
        tails_by_run = {}
        for batch_slice in slice_by_size(
            [len(text) for text, _ in unique_runs], _CHARS_PER_BATCH
        ):
            chars, offsets = code_points(
                [text[entry.ahead :] for text, entry in unique_runs[batch_slice]]
            )
            entry_pieces = np.array(
                [entry.piece for _, entry in unique_runs[batch_slice]]
            )
            best_scores, last_pieces = self._forward(chars, offsets, entry_pieces)
            tail_indices = np.maximum(
                offsets[1:, None] - 1 - np.arange(self.longest + 1), 0
            )
            tails_by_run.update(
                zip(
                    unique_runs[batch_slice],
                    zip(best_scores[tail_indices], last_pieces[tail_indices]),
                )
            )

        matrices = []
        for (_, text, after), runs in zip(chunks, runs_by_chunk):
            pieces, n_before, _ = np.array(self.states(text, after)).T
            best_scores, last_pieces = (
                np.array(rows)[:, n_before]
                for rows in zip(*map(tails_by_run.get, runs))
            )
            exit_scores = (
                self._steps(last_pieces.ravel(), np.tile(pieces, len(runs)))
                if after
                else 0 * last_pieces
            )
            matrices.append(best_scores + exit_scores.reshape(best_scores.shape))
        return matrices

    def chunk_paths(
        self,
        chunks: Sequence[Chunk],
        entry_indices: Sequence[int],
        exit_indices: Sequence[int],
    ) -> pa.ListArray:
        """Return the pieces that start in each chunk, given its entry and exit state indices."""
        aligned_texts = []
        for (before, text, after), entry_index, exit_index in zip(
            chunks, entry_indices, exit_indices
        ):
            entry_overlap = self.states(before, text)[entry_index].ahead
            exit_overlap = self.states(text, after)[exit_index].ahead
            aligned_texts.append(text[entry_overlap:] + after[:exit_overlap])
        return self.best_paths(aligned_texts)
