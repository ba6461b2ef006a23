"""Tests for connected components and tiling, with rows spread across many partitions."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.helpers import create_df, collect_values
from tests.llm.corpus import component_min_ids
from touchline.llm import batches, components, tiles
from touchline.operators.groups import MIN_SLICE_ROWS


@pytest.fixture(scope="module")
def scattered_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(MIN_SLICE_ROWS, "16")
    return session


def test_finds_components_of_chains_stars_and_cycles(scattered_spark):
    ids = random.Random(1).sample(range(-(2**61), 2**61), 600)
    ids[:100] = sorted(ids[:100])
    edges = [*pairwise(range(100)), *pairwise([*range(100, 300), 100])]
    edges += [(300, leaf) for leaf in range(301, 590)] + [(598, 599)] * 2
    edge_rows = [(max(ids[a], ids[b]), min(ids[a], ids[b])) for a, b in edges]
    result = components.find_components(
        create_df(scattered_spark, components.EDGES_SCHEMA, edge_rows)
    )
    expected = [
        pair for pair in zip(ids, component_min_ids(ids, edges)) if pair[0] != pair[1]
    ]
    assert collect_values(result, "node", "root") == sorted(expected)


@given(arrays(bool, st.tuples(st.integers(1, 8), st.integers(1, 8))))
def test_spanning_edges_preserve_connectivity(adjacency):
    def label_components(rows, columns):
        return component_min_ids(
            range(sum(adjacency.shape)), zip(rows, columns + len(adjacency))
        )

    assert label_components(*components.spanning_edges(adjacency)) == label_components(
        *np.nonzero(adjacency)
    )


def test_spanning_edge_count_is_linear_for_dense_component():
    assert len(components.spanning_edges(np.ones((300, 400), bool))[0]) == 700


@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_rebatching_does_not_split_groups(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    rebatched = batches.rebatch_by_group(table.to_batches(batch_size), ["key"])
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, bounds in rebatched
        for start, end in pairwise(bounds)
    ]
    assert groups == [[key] * count for key, count in sorted(Counter(keys).items())]


def test_skewed_cell_splits_into_small_tiles_covering_each_pair_once(spark):
    members = [(7, node, True) for node in range(400)] + [
        (7, node, False) for node in range(150)
    ]
    members += [
        (8, 1, True),
        (8, 200, True),
        (8, 200, False),
        (9, 1, True),
        (9, 2, True),
    ]
    tiled_df = tiles.assign_tiles(
        create_df(spark, "cell bigint, node bigint, guest boolean", members), 50
    )
    pair_counts = Counter()
    for batch, tile_slices in tiles.read_tiles(tiled_df.toArrow().to_batches()):
        nodes = batch["node"].to_pylist()
        for left_slice, right_slice in tile_slices:
            assert len(nodes[left_slice]) < 80 > len(nodes[right_slice])
            pair_counts.update(
                (left, right)
                for left in nodes[left_slice]
                for right in nodes[right_slice]
            )
    expected = [(left, right) for left in range(150) for right in range(400)]
    assert pair_counts == Counter([*expected, (200, 1), (200, 200)])
