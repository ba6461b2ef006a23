"""Build a trie of conversation prefixes to estimate the savings from prefix caching.

Each conversation is represented by its *path*, the sequence of its turn digests. Paths are sorted
and split into shards of bounded size, so each shard covers a range of prefixes and even duplicates
of one conversation can span many shards. Each shard builds and traverses a double-array trie. Only
nodes on a shard's first and last path can be shared with another shard; their partial aggregates
are merged globally.

To bound row size, long conversations are split into *bands* of turns. A band's path starts with a
*stem*, a digest that represents all preceding turns. Totals from deeper bands are propagated upward
through each node's smallest ``conv_id`` to avoid double counting.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    every,
    explode,
    expr,
    length,
    lit,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
)

from touchline.llm.batches import lengths_to_offsets, to_binary_array, slice_by_size
from touchline.llm.double_array import DoubleArray, levels
from touchline.operators.groups import lookup
from touchline.operators.ordered import OrderedGroups
from touchline.scratch import materialize

_DIGEST_BYTES = 16
_SUBTREE_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
_NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", *_SUBTREE_COLUMNS)
# A shard row is a complete node, a partial aggregate of a shared node (`path` is set), or the end
# of a conversation. `parent_path` is set if the parent's smallest conv_id is unknown until merged.
_SHARD_SCHEMA = (
    f"{', '.join(f'{name} bigint' for name in _NODE_COLUMNS)}, n_bytes bigint, is_leaf boolean,"
    " is_stem boolean, is_end boolean, path binary, parent_path binary"
)


class PrefixTrie(NamedTuple):
    """Output tables of ``build_prefix_trie``; see that function for their columns."""

    nodes: DataFrame
    ends: DataFrame


def _digest(value: Column) -> Column:
    return unhex(substring(sha2(value, 256), 1, 2 * _DIGEST_BYTES))


def _split_into_bands(
    turns: DataFrame, conversations: DataFrame | None, band_turns: int
) -> DataFrame:
    """Return a row per conversation and band: start depth (``top``), ``path`` and text sizes."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    hashed_turns = materialize(
        turns.filter("conv_id IS NOT NULL").select(
            col("conv_id").cast("bigint").alias("conv_id"),
            "turn",
            _digest(concat_ws(" ", octet_length(role), role, text)).alias("digest"),
            octet_length(text).alias("n_bytes"),
        )
    )
    ordered_turns = OrderedGroups.of(hashed_turns, ["conv_id"], ["turn", "digest"])
    bands = (
        ordered_turns.numbered("depth", "length")
        .rows.groupBy(
            "conv_id", "length", expr(f"depth - 1 - (depth - 1) % {band_turns} AS top")
        )
        .agg(
            sort_array(collect_list(struct("depth", "digest", "n_bytes"))).alias(
                "turns"
            )
        )
        .selectExpr(
            "conv_id",
            "top",
            f"top + {band_turns} < length AS goes_on",
            "array_prepend(turns.n_bytes, 0) AS sizes",
            "binary(array_join(cast(turns.digest AS array<string>), '')) AS path",
        )
    )
    # The sum of the preceding bands' 96-bit hashes identifies the preceding turns.
    hex_digest = sha2(concat(col("top").cast("string").cast("binary"), "path"), 256)
    high, low = (
        conv(hex_digest.substr(pos, 12), 16, 10).cast("decimal(15, 0)")
        for pos in (1, 13)
    )
    band_hash = (high * 2**48 + low).cast("decimal(38, 0)")
    ordered_bands = OrderedGroups.of(
        bands, ["conv_id"], ["top"], ordered_turns.balanced
    )
    with_stems = ordered_bands.running({"so_far": band_hash}).rows.withColumn(
        "stem", col("so_far") - band_hash
    )
    empty_band_exprs = ("array(0) AS sizes", "X'' AS path")
    # A stem must include every conversation of the node it represents, even those that end there.
    stub_bands = with_stems.filter(
        f"NOT goes_on AND size(sizes) > {band_turns}"
    ).selectExpr(
        "conv_id",
        f"top + {band_turns} AS top",
        "true AS goes_on",
        "so_far AS stem",
        *empty_band_exprs,
    )
    with_stems = with_stems.unionByName(stub_bands, allowMissingColumns=True)
    if conversations is not None:
        conv_ids = conversations.select(
            col("conv_id").cast("bigint").alias("conv_id")
        ).dropna()
        empty_convs = conv_ids.distinct().join(
            hashed_turns.select("conv_id").distinct(), "conv_id", "anti"
        )
        root_bands = empty_convs.selectExpr(
            "*", "0L AS top", "false AS goes_on", "0 AS stem", *empty_band_exprs
        )
        with_stems = with_stems.unionByName(root_bands, allowMissingColumns=True)
    path = concat(_digest(col("stem").cast("string")), "path").alias("path")
    return materialize(with_stems.select("conv_id", "top", "goes_on", "sizes", path))


def _dense_ids(paths: list[bytes], offsets: np.ndarray) -> np.ndarray:
    """Dictionary-encode the digests in level order, so that most siblings get adjacent ids."""
    digests = np.frombuffer(b"".join(paths), f"V{_DIGEST_BYTES}")
    level_order = np.concatenate([positions for _, positions in levels(offsets)])
    byte_offsets = np.arange(len(digests) + 1) * _DIGEST_BYTES
    ids = np.empty(len(digests), np.int64)
    ids[level_order] = (
        to_binary_array(digests[level_order].view("u1"), byte_offsets)
        .dictionary_encode()
        .indices
    )
    return ids


def _build_shard_rows(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Build a trie from a shard's sorted bands and traverse it to emit ``_SHARD_SCHEMA`` rows."""
    band_cols = {
        name: shard[name].to_numpy(zero_copy_only=False)
        for name in ("conv_id", "top", "goes_on", *_SUBTREE_COLUMNS)
    }
    paths = shard["path"].to_pylist()
    offsets = lengths_to_offsets(shard["sizes"].value_lengths())
    symbols = _dense_ids(paths, offsets)
    sizes = shard["sizes"].flatten().to_numpy()
    trie = DoubleArray(symbols, offsets)
    parent = trie.check

    node_cols = {
        name: np.zeros(len(parent), np.int64) for name in (*_NODE_COLUMNS, "n_bytes")
    }
    node_cols["conv_id"][:] = np.iinfo(np.int64).max
    cursors = np.zeros(len(paths), np.int64)
    slots_by_level = []
    shared_paths = {}
    for level, (active, positions) in enumerate(levels(offsets)):
        slots = cursors[active] = trie.step(cursors[active], symbols[positions])
        np.minimum.at(node_cols["conv_id"], slots, band_cols["conv_id"][active])
        np.add.at(node_cols["n_convs"], slots, 1)
        node_cols["depth"][slots], node_cols["n_bytes"][slots] = (
            band_cols["top"][active] + level,
            sizes[positions],
        )
        slots_by_level.append(np.unique(slots))
        for boundary_row in {0, len(paths) - 1} & {active[0], active[-1]}:
            shared_paths[cursors[boundary_row]] = paths[boundary_row][
                : (level + 1) * _DIGEST_BYTES
            ]

    used_slots = np.concatenate(slots_by_level)
    is_leaf = np.ones(len(parent), bool)
    shared_index = np.full(len(parent), -1)
    is_leaf[parent[used_slots]] = is_leaf[cursors[band_cols["goes_on"]]] = False
    shared_index[list(shared_paths)] = np.arange(len(shared_paths))
    # A shared node's own contribution is only known after its partial aggregates are merged.
    is_complete = shared_index < 0
    node_cols["n_leaves"] += is_complete & is_leaf
    node_cols["saved_tokens"] += (
        is_complete * (node_cols["n_convs"] - 1) * node_cols["n_bytes"]
    )
    for name in _SUBTREE_COLUMNS:
        np.add.at(node_cols[name], cursors, band_cols[name])
    for slots in reversed(slots_by_level):
        np.add.at(node_cols["n_children"], parent[slots], is_complete[slots])
        for name in ("n_leaves", "saved_tokens"):
            np.add.at(node_cols[name], parent[slots], node_cols[name][slots])

    is_last_band = ~band_cols["goes_on"]
    slots, parent_slots = (
        np.concatenate([nodes, cursors[is_last_band]])
        for nodes in (used_slots, parent[used_slots])
    )
    is_end = np.arange(len(slots)) >= len(used_slots)
    output = {name: values[slots] for name, values in node_cols.items()}
    output["conv_id"][is_end], output["parent_conv_id"] = (
        band_cols["conv_id"][is_last_band],
        node_cols["conv_id"][parent_slots],
    )
    output |= {
        "is_leaf": is_leaf[slots],
        "is_stem": parent_slots == 0,
        "is_end": is_end,
    }
    path_array = pa.array(shared_paths.values(), pa.binary())
    output["path"] = path_array.take(
        pa.array(shared_index[slots], mask=is_complete[slots] | is_end)
    )
    output["parent_path"] = path_array.take(
        pa.array(shared_index[parent_slots], mask=is_complete[parent_slots])
    )
    return pa.record_batch(output)


def _build_shard_tries(
    shard_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in slice_by_size(
            batch["sizes"].value_lengths().to_numpy(), shard_turns
        ):
            yield _build_shard_rows(batch[shard])


def _merge_shared_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge shared nodes and add each one's contribution to its own and its ancestors' totals."""
    merged = materialize(
        partial_nodes.groupBy(
            "path", "parent_path", "depth", "n_bytes", "is_stem", "is_end"
        ).agg(
            F.min("conv_id").alias("conv_id"),
            every("is_leaf").alias("is_leaf"),
            *(F.sum(name).alias(name) for name in ("n_convs", *_SUBTREE_COLUMNS)),
        )
    )
    prefix_lengths = sequence(lit(_DIGEST_BYTES), length("path"), lit(_DIGEST_BYTES))
    contributions = (
        merged.withColumn("length", explode(prefix_lengths))
        .groupBy(expr("substring(path, 1, length) AS path"))
        .agg(
            expr("count_if(length = length(parent_path)) AS more_n_children"),
            expr("count_if(is_leaf) AS more_n_leaves"),
            expr("sum((n_convs - 1) * n_bytes) AS more_saved_tokens"),
        )
    )
    totals = {name: col(name) + col(f"more_{name}") for name in _SUBTREE_COLUMNS}
    return merged.join(contributions, "path").withColumns(totals).select(merged.columns)


def _build_band_tries(bands: DataFrame, shard_turns: int) -> DataFrame:
    """Build the bands' tries and return their fully merged nodes and conversation end rows."""
    sorted_bands = bands.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path"
    )
    shard_rows = materialize(
        sorted_bands.mapInArrow(partial(_build_shard_tries, shard_turns), _SHARD_SCHEMA)
    )
    shared_nodes = _merge_shared_nodes(shard_rows.filter("path IS NOT NULL"))
    complete_rows = shard_rows.filter("path IS NULL").unionByName(
        shared_nodes, allowMissingColumns=True
    )
    parents = shared_nodes.selectExpr("path AS parent_path", "conv_id AS merged_id")
    parent_id = expr("if(is_stem, NULL, coalesce(merged_id, parent_conv_id))")
    return lookup(complete_rows, parents, ["parent_path"]).withColumn(
        "parent_conv_id", parent_id
    )


def _with_descendant_totals(
    bands: DataFrame, band_turns: int, shard_turns: int
) -> DataFrame:
    """Add ``_SUBTREE_COLUMNS``, summed over deeper nodes whose smallest conv_id is the band's."""
    zero_totals = dict.fromkeys(_SUBTREE_COLUMNS, lit(0).cast("bigint"))
    non_root_bands = bands.filter("top > 0")
    if non_root_bands.isEmpty():
        return bands.withColumns(zero_totals)
    nodes = _build_band_tries(
        non_root_bands.withColumns(zero_totals), shard_turns
    ).filter("NOT is_stem AND NOT is_end")
    offset_expr = f"(depth - 1) % {band_turns}"
    next_band_totals = nodes.groupBy(
        "conv_id", expr(f"depth - 1 - {offset_expr} - {band_turns} AS top")
    ).agg(
        expr(f"count_if({offset_expr} = 0) AS n_children"),
        expr("count_if(is_leaf) AS leaves"),
        expr("sum((n_convs - 1) * n_bytes) AS saved"),
    )
    joined = bands.join(next_band_totals, ["conv_id", "top"], "left").fillna(0)
    with_height = materialize(joined.withColumn("height", -col("top")))
    sum_cols = {"n_leaves": col("leaves"), "saved_tokens": col("saved")}
    running_totals = (
        OrderedGroups.of(with_height, ["conv_id"], ["height"]).running(sum_cols).rows
    )
    return materialize(running_totals.select(*bands.columns, *_SUBTREE_COLUMNS))


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = 2**15,
    band_turns: int = 64,
) -> PrefixTrie:
    """Build a prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each distinct prefix of turns is a node, with the empty prefix as the root at depth 0. A node's
    members are the conversations that start with its prefix. Ids in ``conversations`` with no turns
    belong to the root. Turns are compared by a 128-bit digest of their role and full text.

    ``nodes`` has one row per node, keyed by ``conv_id`` (its smallest member) and ``depth``, with
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, and two totals over the
    node and its descendants: ``n_leaves`` and ``saved_tokens``. Each node saves the UTF-8 byte
    length of its last turn's text times ``n_convs - 1``. ``ends`` has one row per ``conv_id``, with
    the ``node_conv_id`` and ``depth`` of its terminal node.

    A task processes about ``shard_turns`` turns at a time and a row holds up to ``band_turns``;
    neither affects the results. A null role or text is treated as empty, and rows with a null
    ``conv_id`` are dropped. Null turn numbers sort first, ties are broken by digest, and a
    duplicate row counts as an additional turn. Other columns are ignored. If there are no
    conversations, the trie has no nodes, not even a root.
    """
    if min(shard_turns, band_turns) < 1:
        raise ValueError("shard_turns and band_turns must be at least 1")
    bands = _split_into_bands(turns, conversations, band_turns)
    trie_rows = _build_band_tries(
        _with_descendant_totals(bands, band_turns, shard_turns), shard_turns
    )
    return PrefixTrie(
        trie_rows.filter("NOT is_end AND (depth = 0 OR NOT is_stem)").select(
            *_NODE_COLUMNS
        ),
        trie_rows.filter("is_end").selectExpr(
            "conv_id", "parent_conv_id AS node_conv_id", "depth"
        ),
    )
