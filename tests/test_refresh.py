"""Tests that late-arriving data updates the store and saved tables without changing other data."""

import shutil
from collections import Counter

from tests import plain_pages
from tests.helpers import (
    NOON,
    assert_same_rows,
    make_raw_match,
    collect_rows,
    run_reference_sql,
    stopping_before,
    read_table_rows,
    collect_values,
    write_tables,
)
from tests.made_up_pages import (
    make_fetch,
    make_lineups_page,
    make_odds_row,
    make_pitch,
    make_stat_row,
    make_stats_page,
)
from tests.test_season_files import read_files
from touchline.operators.page_repair import RULE_TABS
from touchline.plans import betting, features, quality
from touchline.plans.refresh import (
    refresh_match_store,
    refresh_season,
    repair_gaps_from_pages,
)
from touchline.sources.store import Outputs
from touchline.sources.tables import read_table


def test_refresh_summary_counts_matches_by_season_and_source(spark, sample):
    sources = {}
    for _, season, _, records in sorted(read_files(sample), key=lambda file: file[0]):
        for record in records.values():
            if record.get("date") or record["match_id"] not in sources:
                sources[record["match_id"]] = (season, "season_file")
    pages = plain_pages.build_matches(read_table_rows(sample, "match_pages"))
    for row in run_reference_sql(sample, "plan_match_fetches"):
        if row["match_id"] in pages and pages[row["match_id"]].header:
            sources[row["match_id"]] = (row["season"], "pages")
    for row in run_reference_sql(sample, "current_rows"):
        if row["match_date"] is not None or row["match_id"] not in sources:
            sources[row["match_id"]] = (row["season"], "store")

    def query_ids(query_name: str) -> set[str]:
        return {row["match_id"] for row in run_reference_sql(sample, query_name)}

    removed_ids = query_ids("approved_ids") & (
        query_ids("parse_error_log") | query_ids("review_list_lines")
    )
    counts = Counter(
        source for key, source in sources.items() if key.strip() not in removed_ids
    )
    summary = collect_values(
        refresh_match_store(spark, sample), "season", "origin", "match_count"
    )
    assert summary == sorted((*source, count) for source, count in counts.items())


def test_downstream_jobs_read_refreshed_store(spark, tmp_path):
    pages = {
        "stats": make_stats_page(
            rows=[
                make_stat_row("Posiadanie piłki", "60%", "40%"),
                make_stat_row("Rzuty rożne", "7", "2"),
            ]
        ),
        "lineups": make_lineups_page(make_pitch([["7"], ["6", "5"]])),
        "totals": make_odds_row("Zentobet", "1.5", "2.5", line="2.5"),
        "handicap": make_odds_row("Zentobet", "1.8", line="-"),
    }
    records = [
        ("m1", "Ignored"),
        ("filed", "Older"),
        ("filed", "Newer"),
        ("doubtful", "Gone"),
    ]
    season_file = (
        "match_id,team_1,team_2,date,league,goals_1,goals_2,winner\n"
        + "".join(
            f"{match_id},{team},B,01.01.2022 12:00,Old,0,0,0\n"
            for match_id, team in records
        )
    )
    tables = write_tables(
        tmp_path / "in",
        raw_matches=[
            make_raw_match(1),
            {"row_id": 7, "match_id": "stub", "season": "2020-2021"},
        ],
        league_aliases=[("Old", "League")],
        id_lists=[
            ("football_2020_2021_ids.csv", "stub", NOON),
            ("review_.csv", "doubtful", NOON),
        ],
        match_pages=[
            make_fetch(page_id, "stub", *page)
            for page_id, page in enumerate(pages.items())
        ],
        season_files=[("football_2021_2022_data_1.csv", season_file)],
        refetched_rows=[
            {
                "fetch_id": fetch_id,
                "match_id": match_id,
                "season": "other",
                "bet_1": 2.0,
            }
            for fetch_id, match_id in enumerate(("filed", "unknown"))
        ],
        removal_decisions=[("doubtful", "t", NOON), ("m1", "t", NOON)],
    )
    out = tmp_path / "out"
    summary = refresh_match_store(spark, tables, out)
    assert collect_values(summary, *summary.columns) == [
        ("2020-2021", "pages", 1, 0, 1),
        ("2020-2021", "store", 1, 0, 1),
        ("2021-2022", "season_file", 1, 1, 1),
    ]
    store_df = read_table(spark, out, "raw_matches")
    assert collect_values(store_df, "row_id", "match_id", "team_1", "bet_1") == [
        (1, "m1", "A", None),
        (9, "filed", "Newer", 2.0),
        (10, "stub", "Home", None),
    ]

    clean_df = quality.clean_matches(spark, out)
    assert collect_values(clean_df, "league") == ["League"] * 3
    (scraped_row,) = collect_rows(clean_df.filter("match_id = 'stub'"))
    assert (scraped_row["possession_1"], scraped_row["team_1_line_1"]) == (60, "6-5")
    stats_df = quality.team_season_statistics(spark, out)
    corners_df = stats_df.filter("team = 'Home' AND stat_name = 'corner_kicks'")
    assert collect_values(corners_df, "mean_for", "mean_against") == [(7, 2)]
    assert collect_values(
        betting.unpivot_markets(spark, out), "market", "line_value", "odds"
    ) == [
        ("above", 2.5, 1.5),
        ("below", 2.5, 2.5),
        ("handicap_1", 0, 1.8),
    ]


def test_interrupted_refresh_completes_on_rerun(spark, tmp_path):
    def make_possession(home_pct: int) -> dict:
        return {"possession_1": f"{home_pct}%", "possession_2": f"{100 - home_pct}%"}

    seasons = {1: "a", 2: "b", 3: "c"}
    rows = [
        make_raw_match(n, season=season, **make_possession(50))
        for n, season in seasons.items()
    ]
    rows += [
        make_raw_match(0, season="b", match_id="m3"),
        make_raw_match(4, "X", "Y", season="c"),
    ]
    fetches = [
        {"fetch_id": n, "match_id": match_id, "season": "a", **make_possession(60 + n)}
        for n, match_id in enumerate(["unknown", "m1", "m2", "m3"])
    ]
    tables = write_tables(tmp_path, raw_matches=rows, refetched_rows=fetches)
    out = tmp_path / "out"
    features.build_model_table(spark, tables, out)
    with stopping_before("model_table"):
        refresh_season(spark, tables, out, "b")
    result_df = refresh_season(spark, tables, out, "b")
    assert collect_values(
        result_df, "match_id", "possession_team_1", "p1_possession", "own_changed"
    ) == [
        ("m1", 50, None, False),
        ("m2", 62, 50, False),
        ("m3", 50, 62, False),
        ("m4", 50, None, False),
    ]


def page_values(match: plain_pages.Match, tab: str) -> dict:
    """Return the values parsed from a tab, keyed by stored column or market cell name."""
    page = match.pages[tab]
    empty_page = plain_pages.parse(None)
    if tab == "stats":
        return (match.header or {}) | (plain_pages.parse_stats(page) or {})
    if tab == "lineups":
        suffixes = ["formation", *(f"line_{n}" for n in range(6))]
        return {
            f"team_{lineup['side']}_{suffix}": value
            for lineup in plain_pages.parse_lineups(page)
            for suffix, value in zip(suffixes, [lineup["formation"], *lineup["lines"]])
        }
    if tab in ("result", "double_chance"):
        return plain_pages.parse_result_odds(
            *((page, empty_page) if tab == "result" else (empty_page, page))
        )
    totals = ("bet_above_{}", "bet_below_{}")
    handicaps = ("bet_handicap{}_1", "bet_handicap{}_2")
    templates = totals if tab == "totals" else handicaps
    line_odds = plain_pages.parse_line_odds(page).items()
    return {
        template.format(line): odds
        for line, odds_pair in line_odds
        for template, odds in zip(templates, odds_pair)
    }


def test_repair_fills_missing_values_from_required_tabs_only(spark, sample, tmp_path):
    def get_non_null_values(row: dict) -> dict:
        cells = [cell for cell in row["market_cells"] or [] if cell["odds"] is not None]
        values = (
            row
            | {cell["cell_name"]: cell["odds"] for cell in cells}
            | {"market_cells": None}
        )
        return {name: value for name, value in values.items() if value is not None}

    out = tmp_path / "out"
    pages = plain_pages.build_matches(read_table_rows(sample, "match_pages"))
    result = collect_rows(repair_gaps_from_pages(spark, sample, out))
    stored_by_id = {
        row["match_id"]: row for row in run_reference_sql(sample, "current_rows")
    }
    repaired_rows = collect_rows(read_table(spark, out, "raw_matches"))
    repaired_tables = write_tables(tmp_path / "after", raw_matches=repaired_rows)
    audit = run_reference_sql(repaired_tables, "audit_completeness")
    unresolved = {(row["match_id"], row["rule_no"]) for row in audit}

    expected = []
    expected_values = {
        match_id: get_non_null_values(row) for match_id, row in stored_by_id.items()
    }
    for finding in run_reference_sql(sample, "audit_completeness"):
        match_id, tab = finding["match_id"], RULE_TABS[finding["rule_no"] - 1]
        match = pages.get(match_id) or plain_pages.Match([])
        filled = {
            name: f"{value:g}%" if name.startswith("possession") else value
            for name, value in page_values(match, tab).items()
            if value is not None
            and name not in get_non_null_values(stored_by_id[match_id])
            if name in stored_by_id[match_id] or name.startswith("bet_")
        }
        expected_values[match_id] |= filled
        page_id = match.latest.get(tab, {}).get("page_id")
        outcome = (
            "still_missing"
            if (match_id, finding["rule_no"]) in unresolved
            else "repaired"
        )
        outcome = "awaiting_fetch" if page_id is None else outcome
        repair = dict(
            tab=tab, page_id=page_id, filled_names=sorted(filled), outcome=outcome
        )
        expected.append(finding | repair)
    assert len({row["outcome"] for row in expected}) == 3
    assert_same_rows(result, expected)
    assert {
        row["match_id"]: get_non_null_values(row) for row in repaired_rows
    } == expected_values
    fetches_df = (
        Outputs(spark, out)
        .table("gap_fetches")
        .read()
        .filter("contains(url, match_id)")
    )
    expected_fetches = {
        (match_id, RULE_TABS[rule_no - 1]) for match_id, rule_no in unresolved
    }
    assert collect_values(fetches_df, "match_id", "tab") == sorted(expected_fetches)

    shutil.copy(f"{sample}/match_pages.parquet", out)
    assert (
        repair_gaps_from_pages(spark, out, out)
        .filter("size(filled_names) > 0")
        .isEmpty()
    )
