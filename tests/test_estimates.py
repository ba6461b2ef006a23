"""Test that the sketch-based jobs stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from tests.helpers import (
    make_raw_match,
    collect_rows,
    run_reference_sql,
    read_table_rows,
    collect_values,
    write_tables,
)
from touchline.operators.profiling import QUARTILES
from touchline.plans.exploration import approx_cardinalities, approx_stat_quartiles
from touchline.schema import RETAINED_STATS, PRICES, SPARSE_STATS, both_sides


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir):
    tables = str(data_dir / "sf0.1")
    values = defaultdict(list)
    for row in run_reference_sql(tables, "current_rows"):
        for name in (*both_sides("goals", *RETAINED_STATS, *SPARSE_STATS), *PRICES):
            if row[name] is not None and (name not in PRICES or row[name] > 0):
                values[row["season"], name].append(row[name])

    estimates = collect_rows(approx_stat_quartiles(spark, tables))
    assert len(estimates) == len(values)
    for row in estimates:
        sorted_values = sorted(values[row["season"], row["column_name"]])
        assert row["value_count"] == len(sorted_values)
        for name, quantile in QUARTILES.items():
            min_rank = bisect_left(sorted_values, row[name]) + 1
            max_rank = bisect_right(sorted_values, row[name])
            tolerance = 0.001 * len(sorted_values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sorted_values)
                <= max_rank + tolerance
            )


def test_approx_cardinalities_are_within_tolerance(spark, data_dir):
    tables = str(data_dir / "sf0.1")
    subjects = {
        "match_id": "match",
        "league": "league",
        "team_1": "team",
        "team_2": "team",
    }
    subjects |= dict.fromkeys(both_sides("team_{}_formation"), "formation")
    values = defaultdict(list)
    for row in read_table_rows(tables, "raw_matches"):
        for column, subject in subjects.items():
            for season in (row["season"], None) if row[column] is not None else ():
                values[subject, season].append(row[column])

    estimates = collect_rows(approx_cardinalities(spark, tables))
    assert len(estimates) == len(values)
    for row in estimates:
        group_values = values[row["subject"], row["season"]]
        assert row["value_count"] == len(group_values)
        assert abs(row["distinct_estimate"] - len(set(group_values))) <= max(
            0.03 * len(set(group_values)), 1
        )


def test_approx_cardinalities_count_empty_strings_but_not_nulls(spark, tmp_path):
    tables = write_tables(tmp_path, raw_matches=[make_raw_match(1, "", "B")])
    overall_df = approx_cardinalities(spark, tables).filter("season IS NULL")
    assert collect_values(overall_df, "subject", "distinct_estimate") == [
        ("formation", 0),
        ("league", 1),
        ("match", 1),
        ("team", 2),
    ]
