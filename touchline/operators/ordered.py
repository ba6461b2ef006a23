"""Skew-tolerant window functions over ordered groups.

A standard window processes each group in a single task. ``OrderedGroups`` does the same when there
are no hot keys. Otherwise, it range-partitions the rows into *slices* of roughly equal size,
evaluates the window within each slice, and propagates the required state across slice boundaries.
Both strategies produce the same results.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from touchline.functions.expressions import pushdown_barrier
from touchline.operators.groups import (
    broadcast_join,
    compute_group_sizes,
    top_n_per_group,
)
from touchline.scratch import materialize

_SLICE_COLUMN = "_slice"
_SAMPLES_PER_SLICE = 16
_JSON_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _sample_cut_points(
    df: DataFrame, columns: Sequence[str], rows_per_slice: int
) -> list[str]:
    """Return JSON-encoded sort keys spaced roughly ``rows_per_slice`` rows apart.

    The keys come from a hash-based sample whose size depends only on the number of slices.
    """
    stride = math.ceil(rows_per_slice / _SAMPLES_PER_SLICE)
    sample = df.filter(pmod(xxhash64(*columns), stride) == 0)
    sorted_keys = sort_array(collect_list(struct(*columns)))
    cut_points = F.filter(
        sorted_keys, lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0
    )
    return sample.agg(
        transform(cut_points, lambda point: to_json(point, _JSON_TIMESTAMP_OPTIONS))
    ).first()[0]


def _cut_points_literal(cut_points: Sequence[str], schema: StructType) -> Column:
    return from_json(
        lit(f"[{','.join(cut_points)}]"), ArrayType(schema), _JSON_TIMESTAMP_OPTIONS
    )


def _with_slices(
    df: DataFrame, columns: Sequence[str], cut_points: Sequence[str]
) -> DataFrame:
    """Add each row's slice index, which is the number of cut points at or before it.

    Uses a binary search in generated code. The cut points are literals in the query plan, so slice
    assignment is deterministic across task retries.
    """
    schema = df.select(*columns).schema
    sliced_df = df.withColumn(_SLICE_COLUMN, lit(0))
    for bit in reversed(range(len(cut_points).bit_length())):
        midpoint = get(
            _cut_points_literal(cut_points[2**bit - 1 :: 2 ** (bit + 1)], schema),
            _SLICE_COLUMN,
        )
        in_upper_half = when(midpoint <= struct(*columns), 1).otherwise(0)
        sliced_df = sliced_df.withColumn(
            _SLICE_COLUMN, col(_SLICE_COLUMN) * 2 + in_upper_half
        )
    return sliced_df.withColumn(_SLICE_COLUMN, pushdown_barrier(col(_SLICE_COLUMN)))


@dataclass(frozen=True)
class OrderedGroups:
    """Builder for window columns over rows grouped by ``keys`` and sorted by ``order``."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    # The group key of each cut point, or None if the rows are not sliced.
    _cut_groups: Column | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        balanced: bool = False,
    ) -> "OrderedGroups":
        """Create ordered groups, slicing the rows if the group sizes are skewed.

        Set ``balanced`` to skip the skew check. ``order`` sorts ascending with nulls first and
        must be unique within a group.
        """
        if balanced or (sizes := compute_group_sizes(df, keys)).balanced:
            return cls(df, keys, order)
        df = materialize(df)
        sort_columns = [*keys, *order]
        cut_points = _sample_cut_points(df, sort_columns, sizes.limit)
        cut_groups = _cut_points_literal(cut_points, df.select(*keys).schema)
        return cls(_with_slices(df, sort_columns, cut_points), keys, order, cut_groups)

    def subdivide(
        self, df: DataFrame, key: str, order: Sequence[str]
    ) -> "OrderedGroups":
        """Group ``df``, which must be derived from this instance's rows, by an additional key.

        Subgroups of balanced groups are also balanced, so they need no new skew check or shuffle.
        """
        keys = (*self.keys, key)
        if self.balanced:
            return OrderedGroups(df, keys, order)
        return OrderedGroups.of(materialize(df), keys, order)

    @property
    def balanced(self) -> bool:
        return self._cut_groups is None

    @property
    def rows(self) -> DataFrame:
        return self._rows if self.balanced else self._rows.drop(_SLICE_COLUMN)

    def numbered(self, name: str, size: str | None = None) -> "OrderedGroups":
        """Add a 1-based row number within each group and, optionally, the group size."""
        return self.running({name: lit(1)}, totals={size: lit(1)} if size else None)

    def running(
        self,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
        totals: Mapping[str, Column] | None = None,
    ) -> "OrderedGroups":
        """Add cumulative ``sums`` and ``maxima`` (including the current row) and group ``totals``.

        Summed values must not be null.
        """
        sums, maxima, totals = sums or {}, maxima or {}, totals or {}
        aggregates = {name: F.sum(value) for name, value in {**sums, **totals}.items()}
        aggregates |= {name: F.max(value) for name, value in maxima.items()}
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        df = self._rows.withColumns(
            {
                name: aggregate.over(full_window if name in totals else running_window)
                for name, aggregate in aggregates.items()
            }
        )
        if self.balanced:
            return replace(self, _rows=df)

        group_window = Window.partitionBy(*self.keys)
        preceding_slices = group_window.orderBy(_SLICE_COLUMN).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_over = struct(
            *(F.sum(name).over(preceding_slices).alias(name) for name in sums),
            *(F.max(name).over(preceding_slices).alias(name) for name in maxima),
            *(
                (F.sum(name).over(group_window) - col(name)).alias(name)
                for name in totals
            ),
        )
        # Only groups that span slices need carry-over state: at most two rows per cut point.
        carry_over_df = (
            self._rows.filter(
                self._group_is_cut(at_start=True) | self._group_is_cut(at_start=False)
            )
            .groupBy(*self._piece)
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
            .select(*self._piece, carry_over.alias("_carried"))
        )
        merged_aggregates = {
            name: greatest(name, f"_carried.{name}") for name in maxima
        }
        for name in (*sums, *totals):
            merged_aggregates[name] = col(name) + coalesce(f"_carried.{name}", lit(0))
        df = broadcast_join(df, carry_over_df, self._piece, "left")
        return replace(self, _rows=df.withColumns(merged_aggregates).drop("_carried"))

    def trailing(
        self, lookback: int, build_columns: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> "OrderedGroups":
        """Add window columns that read at most ``lookback`` prior rows, such as moving averages."""
        if self.balanced or lookback == 0:
            return replace(
                self, _rows=self._rows.withColumns(build_columns(self._window))
            )

        # Replicate the last rows before each cut point into the following slices. A slice holds at
        # least the sampled rows between its cut points, which bounds the number of target slices.
        rows_before_cut = self._rows.filter(self._group_is_cut(at_start=False))
        last_rows = top_n_per_group(
            rows_before_cut,
            [_SLICE_COLUMN],
            [desc(name) for name in self.order],
            lookback,
        )
        target_slices = (
            col(_SLICE_COLUMN) + 1 + n
            for n in range(math.ceil(lookback / _SAMPLES_PER_SLICE))
        )
        overlap_rows = last_rows.withColumn(
            _SLICE_COLUMN, explode(array(*target_slices))
        )
        df = (
            self._rows.withColumn("_lent", lit(False))
            .unionByName(overlap_rows.withColumn("_lent", lit(True)))
            .withColumns(build_columns(self._window))
        )
        return replace(self, _rows=df.filter("NOT _lent").drop("_lent"))

    def _group_is_cut(self, at_start: bool) -> Column:
        """Check whether a row's group contains its slice's lower (``at_start``) or upper bound."""
        return get(self._cut_groups, col(_SLICE_COLUMN) - int(at_start)) == struct(
            *self.keys
        )

    @property
    def _piece(self) -> Sequence[str]:
        return self.keys if self.balanced else (*self.keys, _SLICE_COLUMN)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._piece).orderBy(*self.order)
