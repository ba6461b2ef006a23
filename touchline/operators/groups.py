"""Grouping and join utilities for skewed keys.

A group is *hot* if it has more rows than one task should process. The threshold is a fixed fraction
of the total row count, so the number of hot groups is bounded by the session's parallelism for any
input. Per-group data for hot keys can therefore be broadcast, and a hot group never has to be
shuffled into a single partition.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from touchline.operators.selection import unique_column_name
from touchline.scratch import materialize

# Config keys: the group size up to which no group is split, and the broadcast limit for `lookup`.
MIN_SLICE_ROWS = "spark.touchline.minSliceRows"
MAX_BROADCAST_ROWS = "spark.touchline.maxBroadcastRows"
# Config key: the approximate maximum number of rows per task in `repartition_by_row_count`.
MAX_TASK_ROWS = "spark.touchline.maxTaskRows"
_DEFAULTS = {
    MIN_SLICE_ROWS: "10000",
    MAX_BROADCAST_ROWS: "100000",
    MAX_TASK_ROWS: "1000000",
}

_SLICES_PER_TASK = 4


def _get_int_conf(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, _DEFAULTS[key]))


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the number of tasks a shuffle stage needs to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition up to ``row_count`` narrow rows by unskewed keys, bounding rows per partition.

    Spark sizes partitions by compressed bytes, which greatly underestimates narrow rows' memory use.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(row_count / _get_int_conf(spark, MAX_TASK_ROWS))
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


@dataclass(frozen=True)
class GroupSizes:
    """The row count of the largest group and the threshold above which a group is hot."""

    largest: int
    limit: int

    @classmethod
    def of(
        cls, spark: SparkSession, total: int | None, largest: int | None
    ) -> "GroupSizes":
        """Build from the total and largest-group row counts, which are None for empty input."""
        rows_per_slice = math.ceil(
            (total or 0) / (get_shuffle_task_count(spark) * _SLICES_PER_TASK)
        )
        return cls(
            largest or 0, max(rows_per_slice, _get_int_conf(spark, MIN_SLICE_ROWS))
        )

    @property
    def balanced(self) -> bool:
        return self.largest <= self.limit


def compute_group_sizes(rows: DataFrame, keys: Sequence[str]) -> GroupSizes:
    """Compute group sizes in a single pass over the key columns, using partial aggregation."""
    sizes = rows.groupBy(*keys).agg(count("*").alias("_rows"))
    return GroupSizes.of(
        rows.sparkSession, *sizes.agg(F.sum("_rows"), F.max("_rows")).first()
    )


def broadcast_join(
    rows: DataFrame, small_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast join a table of bounded size. Key comparison is null-safe, as in ``groupBy``."""
    key_aliases = {key: f"_small_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    joined = rows.join(
        broadcast(small_df.withColumnsRenamed(key_aliases)), join_condition, how
    )
    return joined.drop(*key_aliases.values())


def find_hot_keys(rows: DataFrame, keys: Sequence[str], sizes: GroupSizes) -> DataFrame:
    """Return the keys of the hot groups. There are at most a few per task."""
    key_counts = rows.groupBy(*keys).agg(count("*").alias("_rows"))
    return materialize(key_counts.filter(col("_rows") > sizes.limit).select(*keys))


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Join ``rows`` to a table with one row per key, handling key skew in ``rows``.

    Rows with a hot key use a broadcast join to avoid a shuffle. ``how`` is ``inner``, ``left``,
    ``semi`` or ``anti``. Group sizes are computed from ``rows`` unless ``sizes`` provides them or
    an upper bound. ``rows`` is read more than once; materialize it if it is expensive to compute.
    """
    keys = list(keys)
    sizes = sizes or compute_group_sizes(rows, keys)
    if sizes.balanced:
        return rows.join(table, keys, how)
    table = materialize(table)
    hot_keys = find_hot_keys(rows, keys, sizes)
    hot_lookup = broadcast(broadcast_join(table, hot_keys, keys, "semi"))
    shuffle_joined = broadcast_join(rows, hot_keys, keys, "anti").join(table, keys, how)
    return shuffle_joined.unionByName(
        broadcast_join(rows, hot_keys, keys, "semi").join(hot_lookup, keys, how)
    )


def salted_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, salting the hot keys of ``rows``.

    The salt is a hash of each row, so it is deterministic across task retries. Matching rows of
    ``right`` are replicated for every salt value. Only the hot keys are broadcast.
    ``rows`` is read more than once; materialize it if it is expensive to compute.
    """
    keys = list(keys)
    sizes = compute_group_sizes(rows, keys)
    if sizes.balanced:
        return rows.join(right, keys)
    slice_counts = rows.groupBy(*keys).agg(
        ceil(count("*") / sizes.limit).alias("_slices")
    )
    hot_keys = materialize(slice_counts.filter("_slices > 1"))
    num_slices = coalesce("_slices", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            broadcast_join(df, hot_keys, keys, "left")
            .withColumn("_salt", salt)
            .drop("_slices")
        )

    salted_left = add_salt(rows, pmod(xxhash64(*rows.columns), num_slices))
    replicated_right = add_salt(right, explode(sequence(lit(0), num_slices - 1)))
    return salted_left.join(replicated_right, [*keys, "_salt"]).drop("_salt")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    table_rows: int | None = None,
) -> DataFrame:
    """Broadcast join a narrow lookup table, falling back to ``skew_join`` if it is too large.

    The table is counted first unless ``table_rows`` is given.
    """
    if table_rows is None:
        table = materialize(table)
        table_rows = table.count()
    if table_rows <= _get_int_conf(rows.sparkSession, MAX_BROADCAST_ROWS):
        return rows.join(broadcast(table), list(keys), how)
    return skew_join(rows, table, keys, how)


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row the number of times given by ``count_col``, which must be positive.

    A row with n copies is first split into sqrt(n) batches, which are distributed across tasks.
    """
    batch_size = f"bigint(sqrt({count_col}))"
    batches = rows.withColumn(
        "_made", expr(f"explode(sequence(0, {count_col} - 1, {batch_size}))")
    )
    copies = expr(
        f"explode(array_repeat(0, int(least({batch_size}, {count_col} - _made))))"
    )
    repartitioned = batches.repartition(
        get_shuffle_task_count(rows.sparkSession), *batches.columns
    )
    return repartitioned.withColumn("_copy", copies).drop("_made", "_copy")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group.

    Spark applies this limit both before and after the shuffle, so even a hot group shuffles
    only ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    rank_col = unique_column_name(rows, "_place")
    return (
        rows.withColumn(rank_col, row_number)
        .filter(f"{rank_col} <= {n}")
        .drop(rank_col)
    )


def latest(rows: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_col``."""
    return top_n_per_group(rows, keys, [desc(version_col)], 1)
