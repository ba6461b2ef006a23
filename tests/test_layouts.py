"""Tests that bucketed stores join without a shuffle and sorted stores allow row group pruning."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    NOON,
    assert_same_rows,
    capture_executed_plans,
    create_df,
    make_raw_match,
    run_reference_sql,
    collect_values,
    write_tables,
)
from touchline.operators.cleaning import null_unavailable_odds
from touchline.operators.groups import MAX_BROADCAST_ROWS
from touchline.plans import layouts, quality
from touchline.schema import PRICES
from touchline.sources.store import LOOKUP_GROUP_ROWS


@pytest.fixture
def unbroadcast(spark):
    """Return a session with broadcast joins disabled, so small tables join like large ones."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_ROWS, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def shuffles_stored_table(plans: list[str]) -> bool:
    exchange_inputs = re.findall(
        r"\) \w*Exchange\nInput \[\d+\]: (.*)", "\n".join(plans)
    )
    return any(re.search(r"\b(row_id|team_1)#", columns) for columns in exchange_inputs)


def test_merge_purge_and_upsert_do_not_shuffle_bucketed_store(
    unbroadcast, sample, tmp_path
):
    def capture_job_plans(job, tables=sample, out=tmp_path) -> list[str]:
        return capture_executed_plans(
            unbroadcast, lambda: job(unbroadcast, tables, out)
        )

    assert shuffles_stored_table(capture_job_plans(layouts.merge_with_bucketed_store))
    # Simulate a new application, which starts with an empty catalog.
    for table in unbroadcast.catalog.listTables():
        unbroadcast.sql(f"DROP TABLE {table.name}")
    merge_plans = capture_job_plans(layouts.merge_with_bucketed_store)
    assert any(
        "SortMergeJoin" in plan and "Bucketed: true" in plan for plan in merge_plans
    )
    assert not shuffles_stored_table(merge_plans)
    quality.merge_refetched(unbroadcast, sample, tmp_path / "plain")
    assert_same_rows(
        *(
            unbroadcast.read.parquet(f"{tmp_path}/{out}/merged_matches")
            for out in (".", "plain")
        )
    )

    assert not shuffles_stored_table(capture_job_plans(layouts.purge_bucketed_store))
    approved, failed, listed, stored = (
        {row["match_id"] for row in run_reference_sql(sample, name)}
        for name in (
            "approved_ids",
            "parse_error_log",
            "review_list_lines",
            "current_rows",
        )
    )
    retained = {
        key for key in stored if key.strip() not in approved & (failed | listed)
    }
    store_df = unbroadcast.read.parquet(f"{tmp_path}/raw_matches")
    assert retained < stored and collect_values(store_df, "match_id") == sorted(
        retained
    )
    assert len(store_df.inputFiles()) == 8

    (tmp_path / "refetched_rows.parquet").symlink_to(f"{sample}/refetched_rows.parquet")
    assert not shuffles_stored_table(
        capture_job_plans(quality.upsert_refetched, tmp_path, tmp_path / "next")
    )


def test_purge_matches_padded_ids_and_is_idempotent(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        raw_matches=[
            make_raw_match(1),
            make_raw_match(2),
            make_raw_match(3),
            make_raw_match(4, match_id="m1 "),
        ],
        id_lists=[("review_a.csv", line, NOON) for line in (" m1", "m2")],
        removal_decisions=[("m1", "t", NOON), ("m2", "n", NOON), ("m3", "t", NOON)],
    )
    for removed_count in (2, 0):
        report = layouts.purge_bucketed_store(spark, tables, tmp_path / "out")
        assert collect_values(report, "kept_count", "removed_count") == [
            (2, removed_count)
        ]


def rows_scanned(df) -> int:
    """Execute the query and count the rows its Parquet scans read. Requires AQE to be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    scan_metrics = (scan.metrics() for scan in scans if "parquet" in scan.nodeName())
    return sum(metrics.apply("numOutputRows").value() for metrics in scan_metrics)


def test_lookup_scans_one_row_group_for_known_id_and_none_for_unknown(
    spark, sample, tmp_path
):
    session = spark.newSession()
    session.conf.set(LOOKUP_GROUP_ROWS, "100")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    layouts.lookup_matches(session, sample, tmp_path)
    files = Path(tmp_path, "match_lookup").glob("*.parquet")
    assert sum(pq.read_metadata(file).num_row_groups for file in files) > 40

    known_id = run_reference_sql(sample, "clean_matches")[0]["match_id"]
    found_df, unknown_df = (
        layouts.lookup_matches(session, "no such folder", tmp_path, match_id)
        for match_id in (known_id, f"{known_id}?")
    )
    assert 0 < rows_scanned(found_df) <= 100 and rows_scanned(unknown_df) == 0
    assert collect_values(found_df.union(unknown_df), "lookup_status") == [
        "found",
        "unknown",
    ]


def test_lookup_returns_stored_odds_and_season_level_formations(spark, tmp_path):
    formations = {"team_1_formation": "4-4-2", "team_2_formation": "5-5"}
    rows = [
        make_raw_match(1, **formations),
        make_raw_match(2, bet_1=0.0, bet_x=-1.0, team_1_line_0="7"),
    ]
    tables = write_tables(
        tmp_path, raw_matches=[*rows, make_raw_match(3, winner=2, bet_1=1.234)]
    )
    lookup_df = layouts.lookup_matches(
        spark, tables, match_ids=["m2", "m3", "M2", "m2"]
    )
    columns = ("lookup_status", "bet_1", "bet_x", "team_1_formation", "players_team_2")
    assert collect_values(lookup_df, *columns) == [
        ("found", 0, None, "4-4-2", [None] * 11),
        ("rejected", 1.234, None, None, None),
        ("unknown", None, None, None, None),
    ]


def test_keep_zero_preserves_zero_odds(spark):
    schema = ", ".join(f"{name} double" for name in PRICES)
    odds_df = create_df(spark, schema, [(0.0, -1.0, 0.004, 1.005, None, 2.5)])
    default_df = null_unavailable_odds(odds_df)
    assert collect_values(default_df, *PRICES) == [(None, None, None, 1.01, None, 2.5)]
    keep_zero_df = null_unavailable_odds(odds_df, keep_zero=True)
    assert collect_values(keep_zero_df, *PRICES) == [(0, None, 0.004, 1.005, None, 2.5)]
