"""Near-duplicate detection using SimHash fingerprints and an anchor-point similarity join.

Anchor points (Afrati et al., "Fuzzy joins using MapReduce", 2012) are the codewords of a covering
code. A fingerprint's primary anchor is its nearest one, at most the covering radius away. Each
fingerprint is replicated to every anchor within that radius plus the distance threshold, which
includes the primary anchors of all its neighbours.

A code over all 64 bits would need 100,000 replicas of each fingerprint, or assign a fixed fraction
of all fingerprints to each anchor. The bits are therefore split into blocks with thresholds of 1 or
0, such that similar fingerprints are within the threshold on at least one block, and each block has
its own code. There are no false negatives. A Hamming distance of 4 requires about 39 replicas per
fingerprint across two million anchors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    expr,
    get,
    lit,
    lower,
    lpad,
    posexplode,
    struct,
    to_json,
    xxhash64,
)

from touchline.functions.expressions import collection_literal
from touchline.llm.batches import map_text_slices
from touchline.llm.columns import document_key, text_bytes
from touchline.llm.components import (
    EDGES_SCHEMA,
    find_components,
    spanning_edges,
    star_edges,
)
from touchline.llm.tiles import read_tiles, assign_tiles
from touchline.operators.groups import compute_group_sizes, skew_join, top_n_per_group
from touchline.operators.screening import split_by_bloom_filter
from touchline.operators.selection import unique_column_name
from touchline.scratch import materialize

_SEED = 42
_HASH_BATCH_SIZE = 2**16
_PAIR_BATCH_SIZE = 2**21


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _HASH_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def fingerprint(shingle_words: int = 4) -> Column:
    """Return the SimHash of ``text`` as a bigint: the bits set in over half of its shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each shingle, including
    duplicates, is joined with spaces and hashed using XXH64 with seed 42. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null, empty and blank texts have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(text, shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return map_text_slices(compute_fingerprints, text_bytes(), "bigint")


def _mask(bits) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(2**63) if bit == 63 else 2**bit for bit in bits)


@dataclass(frozen=True)
class CoveringCode:
    """Anchor points for one block of bits, matching up to a Hamming distance of ``threshold``.

    A threshold of 1 uses a lengthened Hamming code: the bits cycle through all non-zero syndromes,
    so every word is at most one bit flip from an anchor. With 0, every word is its own anchor.
    """

    bits: range
    threshold: int

    @property
    def radius(self) -> int:
        return self.threshold

    @property
    def _parity_checks(self) -> int:
        return (len(self.bits) + 1).bit_length() - 1 if self.radius else 0

    def _syndrome(self, bit: int) -> int:
        return (bit - self.bits.start) % (2**self._parity_checks - 1) + 1

    def _flips(self) -> list[list[int]]:
        """Return each syndrome's XOR masks to the anchors in range, ordered by Hamming weight."""
        flip_masks = [[] for _ in range(2**self._parity_checks)]
        for distance in range(self.radius + self.threshold + 1):
            for flipped_bits in combinations(self.bits, distance):
                flip_masks[reduce(xor, map(self._syndrome, flipped_bits), 0)].append(
                    _mask(flipped_bits)
                )
        return flip_masks

    def replicate(self, nodes: DataFrame) -> DataFrame:
        """Replicate each fingerprint ``node`` to every anchor ``cell`` in range."""
        word = col("node").bitwiseAND(_mask(self.bits))
        syndrome = lit(0)
        for check in range(self._parity_checks):
            parity_mask = _mask(
                bit for bit in self.bits if self._syndrome(bit) >> check & 1
            )
            syndrome += bit_count(word.bitwiseAND(parity_mask)) % 2 * 2**check
        flip_masks = get(
            collection_literal(self._flips(), "array<array<bigint>>"), syndrome
        )
        return nodes.select(
            "node", posexplode(flip_masks).alias("rank", "flip")
        ).select(
            "node",
            word.bitwiseXOR(col("flip")).alias("cell"),
            expr("rank = 0 AS at_home"),
        )


def covering_codes(max_distance: int) -> list[CoveringCode]:
    """Build per-block codes so that any pair within ``max_distance`` bits matches on some block."""
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    n_fuzzy, n_exact = divmod(max_distance + 1, 2)
    # An exact-match block is as selective as a fuzzy block 1.5 times its width.
    bounds = [
        64 * 3 * block // (3 * n_fuzzy + 2 * n_exact) for block in range(n_fuzzy + 1)
    ]
    codes = [
        CoveringCode(range(start, end), 1) for start, end in zip(bounds, bounds[1:])
    ]
    return codes + [CoveringCode(range(bounds[-1], 64), 0)] * n_exact


def _find_tile_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, tiles in read_tiles(batches):
        nodes = batch["node"].to_numpy()
        sources = []
        targets = []
        for left_rows, right_rows in tiles:
            left_nodes = nodes[left_rows]
            right_nodes = nodes[right_rows]
            step = _PAIR_BATCH_SIZE // len(right_nodes) + 1
            for start in range(0, len(left_nodes), step):
                diff_bits = (left_nodes[start : start + step, None] ^ right_nodes).view(
                    np.uint64
                )
                is_match = (np.bitwise_count(diff_bits) <= max_distance) & (
                    diff_bits != 0
                )
                if is_match.any():
                    rows, columns = spanning_edges(is_match)
                    sources.append(left_nodes[start + rows])
                    targets.append(right_nodes[columns])
        if sources:
            edges = star_edges(np.concatenate(sources), np.concatenate(targets))
            yield pa.record_batch(list(edges), names=["node", "root"])


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_side: int
) -> DataFrame:
    """Return each row's ``key``, fingerprint (``node``) and minimum key of its group (``first``)."""
    codes = covering_codes(max_distance)
    fingerprints = materialize(
        docs.select(
            document_key().alias("key"), fingerprint(shingle_words).alias("node")
        )
    )
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("key").alias("first")))

    replicas = reduce(DataFrame.unionByName, (code.replicate(nodes) for code in codes))
    join_side_expr = "explode(if(at_home, array(false, true), array(true))) AS guest"
    members = replicas.selectExpr("node", "cell", join_side_expr)
    edges = assign_tiles(members, tile_side).mapInArrow(
        partial(_find_tile_edges, max_distance), EDGES_SCHEMA
    )
    components = nodes.join(find_components(edges), "node", "left")
    components = materialize(components.withColumn("root", coalesce("root", "node")))

    min_keys = components.groupBy("root").agg(F.min("first").alias("first"))
    groups = skew_join(components.drop("first"), min_keys, ["root"]).drop("root")
    return skew_join(fingerprints, groups, ["node"])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_side: int = 2**15,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id in the group. Fingerprints are deduplicated before the search,
    and skewed anchors are split into tiles of ``tile_side`` by ``tile_side`` fingerprints.

    Texts are never truncated. Null and empty texts have fingerprint 0 and are matched like any
    other. Duplicate rows are preserved. Null ids sort last, so ``component_id`` is null only if
    every id in the group is null. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_groups(docs, shingle_words, max_distance, tile_side).select(
        "key.doc_id",
        lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_side: int = 2**15,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the smallest id is kept. Ties between equal or null ids are broken by text hash,
    then by row hash. The texts of documents without duplicates are not shuffled.
    """
    key_col = unique_column_name(docs, "key")
    keep_col = unique_column_name(docs, "stays")
    duplicate_keys = materialize(
        _assign_groups(docs, shingle_words, max_distance, tile_side)
        .groupBy("key", expr("key = first AS stays"))
        .count()
        .filter("NOT stays OR count > 1")
        .select(col("key").alias(key_col), col("stays").alias(keep_col))
    )
    candidates, non_candidates = split_by_bloom_filter(
        docs.withColumn(key_col, document_key()), duplicate_keys, key_col
    )
    flagged = skew_join(
        candidates,
        duplicate_keys,
        [key_col],
        sizes=compute_group_sizes(docs, ["doc_id"]),
    )
    row_hash = xxhash64(to_json(struct("*")))
    retained = flagged.filter(coalesce(keep_col, lit(True))).withColumn(
        keep_col, row_hash
    )
    return (
        top_n_per_group(retained, [key_col], [keep_col], 1)
        .drop(keep_col)
        .unionByName(non_candidates)
        .drop(key_col)
    )
