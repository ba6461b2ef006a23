"""Test that skew handling redistributes work for hot keys without changing results."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, row_number, spark_partition_id, when

from tests.helpers import assert_same_rows, create_df, collect_values
from touchline.operators.cleaning import MAX_INLINE_ALIASES, alias_leagues
from touchline.operators.groups import (
    find_hot_keys,
    lookup,
    compute_group_sizes,
    repeat_rows,
    skew_join,
)
from touchline.operators.ordered import OrderedGroups
from touchline.operators.statistics import (
    quantiles,
    value_counts,
    with_group_statistics,
)
from touchline.schema import table_schema

rng = random.Random(3)
KEYS = ["hot"] * 60 + [None] * 30 + [f"small {number}" for number in range(90)]
ROWS = [
    (
        rng.choice(KEYS),
        rng.choice((None, 5, 5, 5, *range(3))),
        number,
        rng.randrange(-5, 9),
        rng.choice("abc"),
    )
    for number in range(3000)
]
ORDER_COLUMNS = ["tied", "id"]


@pytest.fixture
def rows(tight_spark):
    schema = "key string, tied int, id int, value int, label string"
    return create_df(tight_spark, schema, ROWS).repartition(5)


def test_only_large_groups_are_detected_as_hot_keys(rows):
    assert collect_values(
        find_hot_keys(rows, ["key"], compute_group_sizes(rows, ["key"])), "key"
    ) == [None, "hot"]
    assert compute_group_sizes(rows, ["id"]).balanced
    assert compute_group_sizes(rows.limit(0), ["key"]).balanced


def test_hot_key_is_split_into_small_window_partitions(rows):
    def count_partition_rows(window):
        return {
            "size": count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )
        }

    sizes = collect_values(
        OrderedGroups.of(rows, ["key"], ORDER_COLUMNS)
        .trailing(0, count_partition_rows)
        .rows,
        "size",
    )
    assert max(sizes) < len(ROWS) / 12


@pytest.mark.parametrize("keys", [["key"], []])
def test_skewed_running_aggregates_match_standard_window(rows, keys):
    groups = OrderedGroups.of(rows, keys, ORDER_COLUMNS)
    assert not groups.balanced
    sparse_id = when(col("id") % 400 == 0, col("id"))
    result = groups.running(
        {"sum": col("value")}, {"max": sparse_id}, {"total": col("value")}
    ).numbered("place")

    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(*ORDER_COLUMNS)
    expected_columns = {
        "sum": F.sum("value").over(running_window),
        "max": F.max(sparse_id).over(running_window),
        "total": F.sum("value").over(group_window),
        "place": row_number().over(running_window),
    }
    assert_same_rows(result.rows, rows.withColumns(expected_columns))


@pytest.mark.parametrize("reach", [1, 4, 250])
def test_skewed_trailing_values_match_standard_window(rows, reach):
    def build_columns(window):
        return {
            "lag": lag("id", reach).over(window),
            "sum": F.sum("value").over(window.rowsBetween(-reach, 0)),
        }

    result_df = (
        OrderedGroups.of(rows, ["key"], ORDER_COLUMNS)
        .trailing(reach, build_columns)
        .rows
    )
    assert_same_rows(
        result_df,
        rows.withColumns(
            build_columns(Window.partitionBy("key").orderBy(*ORDER_COLUMNS))
        ),
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("join", [skew_join, lookup])
def test_joins_on_hot_keys_match_standard_join(tight_spark, rows, join, how):
    lookup_df = create_df(
        tight_spark,
        "key string, extra int",
        [("hot", 1), ("small 1", 2), (None, 3), ("absent", 4)],
    )
    assert_same_rows(
        join(rows, lookup_df, ["key"], how), rows.join(lookup_df, "key", how)
    )


def test_group_statistics_for_hot_keys_and_small_groups(rows):
    value = col("value").cast("double")
    result_df = with_group_statistics(
        rows, ["key"], {"mean": value}, {"median": value}, {"mode": col("label")}
    )
    expected = []
    for key in {row[0] for row in ROWS}:
        values, labels = zip(*(row[3:] for row in ROWS if row[0] == key))
        mode = min(Counter(labels).items(), key=lambda item: (-item[1], item[0]))[0]
        group_stats = {
            "mean": statistics.fmean(values),
            "median": statistics.median(values),
            "mode": mode,
        }
        expected += [{"key": key, **group_stats}] * len(values)
    assert_same_rows(result_df.select("key", "mean", "median", "mode"), expected)


def test_quantiles_of_skewed_histogram_are_exact(rows):
    histogram_df = value_counts(
        rows.selectExpr("1 AS all", "double(id * id % 1001) AS value"), ["all"]
    )
    result_df = quantiles(histogram_df, ["all"], {"q1": 0.25, "q2": 0.5, "q3": 0.75})
    expected = statistics.quantiles(
        [row[2] ** 2 % 1001 for row in ROWS], method="inclusive"
    )
    assert collect_values(result_df, "q1", "q2", "q3") == [tuple(expected)]


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts_df = create_df(
        spark, "key string, copies bigint", [("hot", 2003), ("one", 1), ("few", 3)]
    )
    repeated_df = repeat_rows(counts_df, "copies").withColumn(
        "task", spark_partition_id()
    )
    assert Counter(collect_values(repeated_df, "key")) == {
        "hot": 2003,
        "one": 1,
        "few": 3,
    }
    assert max(Counter(collect_values(repeated_df, "task")).values()) < 700


def test_aliases_above_inline_limit_are_joined(tight_spark):
    names = [str(number) for number in range(MAX_INLINE_ALIASES + 2)]
    aliases_df = create_df(
        tight_spark, table_schema("league_aliases"), zip(names, names[1:])
    )
    leagues = ["0"] * 50 + ["1", "other", None]
    renamed_df = alias_leagues(
        create_df(tight_spark, "id int, league string", enumerate(leagues)), aliases_df
    )
    expected = {("1", True): 50, ("2", True): 1, ("other", False): 1, (None, False): 1}
    assert renamed_df.columns == ["id", "league", "renamed"]
    assert Counter(collect_values(renamed_df, "league", "renamed")) == expected
