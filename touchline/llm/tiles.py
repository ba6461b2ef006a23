"""Pairwise comparison within cells, partitioned into tiles of bounded size.

In each cell, the left rows (``guest`` is false) are compared with the right rows (``guest`` is
true); an item may appear on both sides. A skewed cell is split into a grid of tiles that are
distributed across tasks, and every left-right pair is still compared exactly once.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from touchline.llm.batches import rebatch_by_group
from touchline.operators.groups import lookup

_TILE_KEYS = ("cell", "tile")


def assign_tiles(members: DataFrame, tile_side: int) -> DataFrame:
    """Partition rows with ``cell``, ``node`` and ``guest`` columns into tiles for ``read_tiles``.

    Each tile holds up to roughly ``tile_side`` rows per side. Other columns are passed through
    unchanged.
    """
    grid_sizes = members.groupBy("cell").agg(
        ceil(count_if(~col("guest")) / tile_side).alias("height"),
        ceil(count_if("guest") / tile_side).alias("width"),
    )
    height = greatest("height", lit(1))
    width = greatest("width", lit(1))
    row = pmod(xxhash64("node"), height)
    column = pmod(xxhash64("node"), width)
    row_tiles = sequence(row * width, (row + 1) * width - 1)
    column_tiles = sequence(column, height * width - 1, width)
    return (
        lookup(members, grid_sizes.filter("height > 1 OR width > 1"), ["cell"])
        .withColumn(
            "tile", explode(when(col("guest"), column_tiles).otherwise(row_tiles))
        )
        .drop("height", "width")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "guest")
    )


def read_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[tuple[slice, slice]]]]:
    """Yield batches of ``assign_tiles`` output with the left and right row slices of each tile.

    Tiles with no pair of distinct nodes to compare are skipped.
    """
    for batch, bounds in rebatch_by_group(batches, _TILE_KEYS):
        starts, ends = bounds[:-1], bounds[1:]
        is_right = batch["guest"].to_numpy(zero_copy_only=False)
        splits = ends - np.add.reduceat(is_right, starts, dtype=np.int64)
        nodes = batch["node"].to_numpy()
        has_distinct_nodes = np.minimum.reduceat(nodes, starts) != np.maximum.reduceat(
            nodes, starts
        )
        has_pairs = has_distinct_nodes & (starts < splits) & (splits < ends)
        tiles = np.stack([starts, splits, ends], axis=1)[has_pairs].tolist()
        yield batch, [
            (slice(start, split), slice(split, end)) for start, split, end in tiles
        ]
