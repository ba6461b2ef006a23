"""Exact means, quantiles and modes for groups of any size."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    floor,
    lit,
    median,
    mode,
    nanvl,
    rint,
    when,
)

from touchline.operators.groups import (
    broadcast_join,
    find_hot_keys,
    compute_group_sizes,
    top_n_per_group,
)
from touchline.operators.ordered import OrderedGroups
from touchline.scratch import materialize

_MILLION = 1e6


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a histogram by counting the occurrences of each non-null ``value`` per group."""
    non_null = df.filter("value IS NOT NULL")
    return non_null.groupBy(*keys, "value").agg(count("*").alias("occurrences"))


def quantiles(
    histogram: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, one column per ``probabilities`` entry."""
    occurrences = col("occurrences")
    running_counts = OrderedGroups.of(histogram, keys, ["value"]).running(
        {"_reached": occurrences}, totals={"_size": occurrences}
    )

    def compute_quantile(probability: float) -> Column:
        position = (col("_size") - 1) * probability
        lower = F.min(when(col("_reached") > floor(position), col("value")))
        upper = F.min(when(col("_reached") > ceil(position), col("value")))
        interpolated = lower + (upper - lower) * F.max(position - floor(position))
        return when(lower == upper, lower).otherwise(interpolated)

    return running_counts.rows.groupBy(*keys).agg(
        *(
            compute_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )


def most_frequent(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's most frequent ``value``, breaking ties by the smallest value."""
    return top_n_per_group(histogram, keys, [desc("occurrences"), "value"], 1).drop(
        "occurrences"
    )


def _deterministic_mean(value: Column, window: WindowSpec | None = None) -> Column:
    """Compute the mean of the values rounded to twelve decimals, independent of row order.

    Each value is split into integer millionths and trillionths. Doubles sum these exactly until
    a group's values total nine billion; beyond that, the least significant bits may vary.
    """

    def apply_window(aggregate: Column) -> Column:
        return aggregate.over(window) if window else aggregate

    millionths = rint(value * _MILLION)
    trillionths = nanvl(rint(value * _MILLION**2) - millionths * _MILLION, lit(0.0))
    total = apply_window(F.sum(millionths)) * _MILLION + apply_window(
        F.sum(trillionths)
    )
    return total / apply_window(count(value)) / _MILLION**2


def _histograms(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, Column]
) -> DataFrame:
    projected = df.select(
        *keys, *(value.alias(name) for name, value in columns.items())
    )
    return value_counts(
        projected.unpivot(list(keys), list(columns), "name", "value"), [*keys, "name"]
    )


def _pivot_values(
    df: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.max(when(col("name") == name, col("value"))).alias(name) for name in names)
    )


def _aggregate_statistics(
    df: DataFrame,
    keys: Sequence[str],
    means: Mapping[str, Column],
    medians: Mapping[str, Column],
    modes: Mapping[str, Column],
) -> Iterator[DataFrame]:
    """Yield a DataFrame with one row per group for each requested type of statistic."""
    if means:
        yield df.groupBy(*keys).agg(
            *(_deterministic_mean(value).alias(name) for name, value in means.items())
        )
    if medians:
        histograms = materialize(_histograms(df, keys, medians))
        median_values = quantiles(histograms, [*keys, "name"], {"value": 0.5})
        yield _pivot_values(median_values, keys, list(medians))
    if modes:
        mode_values = most_frequent(_histograms(df, keys, modes), [*keys, "name"])
        yield _pivot_values(mode_values, keys, list(modes))


def with_group_statistics(
    df: DataFrame,
    keys: Sequence[str],
    means: Mapping[str, Column] | None = None,
    medians: Mapping[str, Column] | None = None,
    modes: Mapping[str, Column] | None = None,
    balanced: bool = False,
) -> DataFrame:
    """Add statistics of each row's group as new columns, ignoring nulls.

    Non-skewed groups use a window, which takes one shuffle. Rows with hot keys are not shuffled:
    they are aggregated into sums and histograms, and the results are broadcast back. Set
    ``balanced`` to skip hot key detection when the data is known not to be skewed.
    """
    means, medians, modes = means or {}, medians or {}, modes or {}
    window = Window.partitionBy(*keys)
    window_exprs = {
        **{name: _deterministic_mean(value, window) for name, value in means.items()},
        **{name: median(value).over(window) for name, value in medians.items()},
        **{
            name: mode(value, deterministic=True).over(window)
            for name, value in modes.items()
        },
    }
    sizes = None if balanced else compute_group_sizes(df, keys)
    if sizes is None or sizes.balanced:
        return df.withColumns(window_exprs)

    df = materialize(df)
    hot_keys = hot_key_stats = find_hot_keys(df, keys, sizes)
    for summary in _aggregate_statistics(
        broadcast_join(df, hot_keys, keys, "semi"), keys, means, medians, modes
    ):
        hot_key_stats = broadcast_join(hot_key_stats, summary, keys, "left")
    non_skewed = broadcast_join(df, hot_keys, keys, "anti").withColumns(window_exprs)
    return non_skewed.unionByName(
        broadcast_join(df, materialize(hot_key_stats), keys, "inner")
    )
