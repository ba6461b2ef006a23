"""Tests for persisted job outputs, recovery from interrupted runs, and idempotency."""

import re
from pathlib import Path

import pytest

from tests.helpers import (
    NOON,
    add_parquet_file,
    assert_same_rows,
    list_data_files,
    make_raw_match,
    collect_rows,
    stopping_before,
    collect_values,
    write_tables,
)
from tests.made_up_pages import make_fetch, make_odds_row, make_stats_page
from touchline.plans import (
    betting,
    collection,
    extraction,
    features,
    imputation,
    modelling,
    quality,
)
from touchline.sources.store import Outputs

# Template for a synthetic error log entry.
LOGGED_ERROR = (
    "2024-01-02 03:04:05,678 - Exception_0 occured id: {};u\n"
    "Traceback (most recent call last):\n  x\n"
)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def written(spark, out):
    return lambda name, *columns: collect_values(
        Outputs(spark, out).table(name).read(), *columns
    )


@pytest.fixture
def list_lines(spark, out):
    """Return a function that reads an ID list's lines by partition directory, without Spark."""

    def read_lines(name: str) -> dict[str, list[str]]:
        lines = {}
        for file in Path(out, name).rglob("part-*.txt"):
            partition = re.sub(
                r"batch=\d+/", "", str(file.parent.relative_to(Path(out, name)))
            )
            lines.setdefault(partition, []).extend(file.read_text().splitlines())
        return {partition: sorted(ids) for partition, ids in lines.items()}

    return read_lines


def test_unreadable_catalogs_are_reported(spark, tmp_path, out, written):
    tables = write_tables(
        tmp_path, league_catalogs=[("cut.json", '{"football": ['), ("fine.json", "{}")]
    )
    assert collection.plan_listing_fetches(spark, tables, out).isEmpty()
    assert written("unreadable_catalogs", "file_name") == ["cut.json"]


def test_discovery_appends_each_page_once(spark, tmp_path, out, list_lines):
    first_page, second_page = (
        ("a-2020-2021.txt", "url", NOON, f'<div id="g_1_{match_id}">')
        for match_id in "xy"
    )
    tables = write_tables(tmp_path, listing_pages=[first_page, first_page])
    with stopping_before("processed_listings"):
        collection.discover_match_ids(spark, tables, out)
    collection.discover_match_ids(spark, tables, out)
    assert list_lines("discovered_ids") == {"season=2020-2021": ["x", "x"]}

    add_parquet_file(tmp_path, "listing_pages", [first_page, second_page])
    counts_df = collection.discover_match_ids(spark, tables, out)
    assert collect_values(counts_df, "match_id", "occurrences") == [("x", 3), ("y", 1)]


def test_collection_resumes_and_retries_failed_matches(
    spark, tmp_path, out, written, list_lines
):
    totals = make_odds_row("Zentobet", "1.5", "2.5", line="2.5")
    pages = [
        ("good", "stats", make_stats_page()),
        ("good", "totals", totals),
        ("bad", "stats", ""),
        ("bad", "totals", totals),
    ]
    tables = write_tables(
        tmp_path,
        id_lists=[
            ("football_2020_2021_ids.csv", match_id, NOON)
            for match_id in ("good", "bad", "good")
        ],
        listing_pages=[("a-2021-2022.txt", "url", NOON, '<div id="g_1_later">')],
        match_pages=[make_fetch(page_id, *page) for page_id, page in enumerate(pages)],
    )
    with stopping_before("ingested_matches"):
        collection.collect_seasons(spark, tables, out)
    collection.collect_seasons(spark, tables, out)
    assert (
        written("ingested_matches", "match_id")
        == written("ingested_line_odds", "match_id")
        == ["good"]
    )
    assert written("ingest_errors", "match_id", "stage") == [
        ("bad", 0),
        *(("good", stage) for stage in range(1, 5)),
    ]
    assert set(written("match_fetches", "match_id")) == {"bad", "later"}
    assert list_lines("season_ids") == {
        "season=2020-2021": ["bad", "good"],
        "season=2021-2022": ["later"],
    }

    add_parquet_file(
        tmp_path,
        "match_pages",
        [
            make_fetch(9, match_id, "stats", make_stats_page(home="New"))
            for match_id in ("good", "bad")
        ],
    )
    ingested_df = collection.ingest_match_pages(spark, tables, out)
    assert collect_values(ingested_df, "match_id", "team_1") == [
        ("bad", "New"),
        ("good", "Home"),
    ]
    assert written("ingested_line_odds", "match_id") == ["bad", "good"]
    assert written("ingest_errors", "stage") == [1, 1, 2, 2, 3, 3, 4, 4]


def test_cleaning_quarantines_invalid_rows_and_keeps_market_cells(
    spark, tmp_path, out, written
):
    cells = [
        {"cell_name": "bet_above_2.5", "odds": 1.9},
        {"cell_name": "bet_what", "odds": 1.9},
    ]
    rows = [
        make_raw_match(1, market_cells=cells),
        make_raw_match(2),
        make_raw_match(3, match_id="m2", winner=2),
    ]
    tables = write_tables(tmp_path, raw_matches=rows)
    quality.clean_matches(spark, tables, out)
    betting.unpivot_markets(spark, tables, out)
    valid_df, rejected_df = (
        spark.read.parquet(f"{out}/checked_matches/status={status}")
        for status in ("kept", "rejected")
    )
    assert collect_values(valid_df, "match_id", "season", "market_cells") == [
        ("m1", "2020-2021", cells)
    ]
    assert collect_values(rejected_df, "match_id", "rejection.reason") == [
        ("m2", "winner_disagrees")
    ]
    assert written("unreadable_cells", "cell_name", "cell_count") == [("bet_what", 1)]


def test_repair_removes_fixed_matches_from_refetch_lists(
    spark, tmp_path, out, list_lines
):
    refetched_row = {
        "fetch_id": 1,
        "match_id": "m1",
        "season": "x",
        "possession_1": "60%",
        "possession_2": "40%",
    }
    tables = write_tables(
        tmp_path, raw_matches=[make_raw_match(1)], refetched_rows=[refetched_row]
    )
    quality.audit_completeness(spark, tables, out)
    assert list_lines("refetch_ids") == {
        f"rule_no={rule}/season=2020-2021": ["m1"] for rule in range(2, 9)
    }
    quality.repair_and_reaudit(spark, tables, out)
    assert list_lines("refetch_ids") == {
        f"rule_no={rule}/season=2020-2021": ["m1"] for rule in range(3, 9)
    }


def test_upsert_refetched_is_idempotent(spark, tmp_path, out, written):
    fetches = [
        {"fetch_id": n, "match_id": match_id, "season": "x", "bet_1": 2.0}
        for n, match_id in enumerate(["m1", "new"])
    ]
    tables = write_tables(
        tmp_path,
        raw_matches=[make_raw_match(1), make_raw_match(2)],
        refetched_rows=fetches,
    )
    first_run_df = quality.upsert_refetched(spark, tables, out)
    assert collect_values(first_run_df, "change_kind") == [
        "inserted",
        "unchanged",
        "updated",
    ]
    first_run_rows = collect_rows(first_run_df.drop("change_kind"))

    second_run_df = quality.upsert_refetched(spark, tables, out)
    assert collect_values(second_run_df, "change_kind") == ["unchanged"] * 3
    assert_same_rows(second_run_df.drop("change_kind"), first_run_rows)
    assert written("repaired_matches", "match_id", "team_1") == [
        ("m1", "A"),
        ("m2", "A"),
        ("new", None),
    ]


@pytest.fixture
def doubtful(tmp_path):
    return write_tables(
        tmp_path,
        raw_matches=[
            make_raw_match(1),
            make_raw_match(2),
            make_raw_match(3),
            make_raw_match(4, match_id="m1 "),
        ],
        scrape_logs=[("a.log", LOGGED_ERROR.format("m1") + LOGGED_ERROR.format("m2"))],
        id_lists=[("review_a.csv", line, NOON) for line in (" m1", "m2", "m2")],
        removal_decisions=[
            ("m1", "t", NOON),
            ("m1", "n", NOON),
            ("m2", "T", NOON),
            ("m3", "t", NOON),
        ],
    )


def test_restarted_purge_leaves_store_and_errors_consistent(
    spark, doubtful, out, written
):
    with stopping_before("open_errors"):
        quality.purge_logged_failures(spark, doubtful, out)
    quality.purge_logged_failures(spark, doubtful, out)
    assert written("purged_matches", "match_id", "team_1") == [("m2", "A"), ("m3", "A")]
    assert written("open_errors", "match_id", "traceback") == [
        ("m2", "Traceback (most recent call last):\n  x")
    ]


def test_purge_removes_ids_from_review_lists(spark, doubtful, out, written, list_lines):
    first_run_rows = collect_rows(quality.purge_listed_matches(spark, doubtful, out))
    assert_same_rows(quality.purge_listed_matches(spark, doubtful, out), first_run_rows)
    assert written("purged_matches", "match_id") == ["m2", "m3"]
    assert list_lines("review_lists") == {"file_name=review_a.csv": ["m2", "m2"]}


def test_total_error_count_is_reported(spark, doubtful, out, written):
    extraction.parse_error_log(spark, doubtful, out)
    assert written("logged_error_total", "error_count") == [2]


def test_imputation_reports_null_counts_and_irregular_lineups(
    spark, tmp_path, out, written
):
    cells = [
        {"cell_name": name, "odds": 1.9}
        for name in ("bet_below_2.5", "bet_handicap-1_1")
    ]
    lineup = {
        "team_1_formation": "4-4-2",
        "team_2_formation": "4-4-2",
        "team_1_line_0": "6",
        "team_1_line_1": "7",
    }
    tables = write_tables(
        tmp_path,
        raw_matches=[
            make_raw_match(1, **lineup, market_cells=cells),
            make_raw_match(2),
        ],
    )
    imputation.impute_matches(spark, tables, out)
    null_counts = written("imputation_gaps", "column_name", "stage_name", "null_count")
    assert {
        ("team_1_formation", "before", 1),
        ("fouls_1", "before", 2),
        ("ratings_2", "after", 2),
    } <= set(null_counts)
    assert not [
        row
        for row in null_counts
        if row[1] == "after" and not row[0].startswith(("bet_", "ratings_2"))
    ]
    assert written("irregular_lineups", "match_id", "side", "found_count") == [
        ("m1", 1, 9)
    ]
    assert written("imputed_matches", "totals_cells") == [None, cells[:1]]


def test_model_table_is_built_from_saved_seasons(spark, tmp_path, out):
    tables = write_tables(
        tmp_path, raw_matches=[make_raw_match(1), make_raw_match(2, season="2021-2022")]
    )
    features.transform_seasons(spark, tables, out)
    model_df = features.build_model_table(spark, "no such folder", out)
    assert collect_values(model_df, "match_id", "p1_goals", "p3_goals") == [
        ("m1", None, None),
        ("m2", 1, 0),
    ]


def test_model_table_is_reused_until_transformed_seasons_change(spark, tmp_path, out):
    tables = write_tables(tmp_path, raw_matches=[make_raw_match(1), make_raw_match(2)])
    features.build_model_table(spark, tables, out)
    files = list_data_files(out)
    assert features.build_model_table(spark, tables, out).count() == 2
    assert list_data_files(out) == files
    add_parquet_file(tmp_path, "raw_matches", [make_raw_match(3)])
    features.transform_seasons(spark, tables, out)
    assert modelling.prepare_features(spark, tables, out).count() == 3


def test_merge_preserves_market_cells(spark, tmp_path, out, written):
    cells = [{"cell_name": "bet_above_2.5", "odds": 1.9}]
    tables = write_tables(
        tmp_path,
        raw_matches=[make_raw_match(1, market_cells=cells)],
        refetched_rows=[{"fetch_id": 1, "match_id": "m1", "season": "s"}],
    )
    quality.merge_refetched(spark, tables, out)
    assert written("merged_matches", "market_cells") == [cells]
