"""Connected components via connectivity-preserving edge reduction within and across partitions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.batches import rebatch_by_group
from touchline.operators.components import connected_components

EDGES_SCHEMA = "node bigint, root bigint"

_EDGES_PER_BATCH = 10**6


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge components along edges. ``labels`` maps each index to the smallest in its component."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to one (node, root) edge per non-root node, preserving connectivity."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[merge_labels(np.arange(len(nodes)), *np.split(indices, 2))]
    return nodes[nodes != roots], roots[nodes != roots]


def spanning_edges(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of a small edge subset with the same connectivity as the matrix.

    The first edge of each row and column already connects most of a dense component, so its pairs
    are never fully enumerated.
    """
    n_rows = len(adjacency)
    rows = np.flatnonzero(adjacency.any(axis=1))
    columns = np.flatnonzero(adjacency.any(axis=0))
    left = np.concatenate([rows, adjacency[:, columns].argmax(axis=0)])
    right = np.concatenate([adjacency[rows].argmax(axis=1), columns])
    labels = merge_labels(np.arange(sum(adjacency.shape)), left, right + n_rows)
    extra_left, extra_right = np.nonzero(
        adjacency & (labels[:n_rows, None] != labels[n_rows:])
    )
    return np.concatenate([left, extra_left]), np.concatenate([right, extra_right])


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, _ in rebatch_by_group(_coalesce_batches(batches), ["node"]):
        edges = star_edges(batch["node"].to_numpy(), batch["root"].to_numpy())
        yield pa.record_batch(list(edges), names=["node", "root"])


def _merge_within_partitions(links: DataFrame) -> DataFrame:
    partitioned = links.distinct().repartition("node").sortWithinPartitions("node")
    return partitioned.mapInArrow(_contract, EDGES_SCHEMA)


def find_components(links: DataFrame) -> DataFrame:
    """Compute ``connected_components`` over bigint nodes, merging locally within each partition.

    Callers first reduce each task's edges with ``star_edges``, leaving few edges per node per task.
    """
    return connected_components(links, _merge_within_partitions)
