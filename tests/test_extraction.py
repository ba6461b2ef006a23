"""Compare the page extraction jobs with the reference parser on sample and edge-case HTML."""

import pytest

from tests import plain_pages as plain
from tests.helpers import (
    NOON,
    assert_same_rows,
    make_raw_match,
    run_reference_sql,
    read_table_rows,
    write_tables,
)
from tests.made_up_pages import (
    make_fetch,
    make_stat_row,
    make_stats_page,
    make_edge_case_fetches,
)
from touchline.plans import collection, extraction, quality
from touchline.schema import PAGE_STATS, both_sides
from touchline.site import STAT_LABELS
from touchline.streaming.jobs import stream_page_headers


@pytest.fixture(scope="module", params=["sample", "unusual"])
def tables(request, spark, sample, tmp_path_factory):
    if request.param == "sample":
        return sample
    fetches = make_edge_case_fetches()
    listed_ids = [*{fetch["match_id"] for fetch in fetches} - {"no_pitch"}, "unfetched"]
    cells = [
        {"cell_name": name, "odds": 2.0}
        for name in ("bet_handicap-_1", "bet_above_2.5", "bet_below_1")
    ]
    return write_tables(
        tmp_path_factory.mktemp("pages"),
        match_pages=fetches
        + [
            {**fetch, "match_id": "m1", "page_id": 100 + fetch["page_id"]}
            for fetch in fetches[:6]
        ],
        raw_matches=[
            make_raw_match(1, market_cells=cells),
            {"row_id": 2, "match_id": "plain", "season": "x"},
        ],
        id_lists=[
            ("football_2020_2021_ids.csv", match_id, NOON)
            for match_id in [*listed_ids, "m1"]
        ]
        + [
            ("review_2020.csv", match_id, NOON)
            for match_id in (" spoiled", "unfetched", "")
        ],
        listing_pages=[
            (
                "a-2019-2020.txt",
                "u",
                NOON,
                '<div id="g_1_no_pitch "><div id="g_1_rich"><div id="g_1_">',
            )
        ],
    )


@pytest.fixture(scope="module")
def matches(tables):
    return plain.build_matches(read_table_rows(tables, "match_pages"))


def build_expected_rows(matches, extract_rows) -> list[dict]:
    return [
        {"match_id": match_id, **row}
        for match_id, match in matches.items()
        for row in extract_rows(match)
        if row
    ]


def line_odds(match) -> list[dict]:
    return [
        {"market": market, "line_text": line, "odds_1": odds_1, "odds_2": odds_2}
        for market in ("totals", "handicap")
        for line, (odds_1, odds_2) in plain.parse_line_odds(match.pages[market]).items()
    ]


def result_odds(match) -> dict:
    return plain.parse_result_odds(match.pages["result"], match.pages["double_chance"])


def test_headers(spark, tables, matches):
    assert_same_rows(
        extraction.extract_headers(spark, tables),
        build_expected_rows(matches, lambda match: [match.header]),
    )


def test_stat_rows(spark, tables, matches):
    expected = build_expected_rows(
        matches, lambda match: plain.stat_rows(match.pages["stats"])
    )
    assert_same_rows(extraction.extract_stat_rows(spark, tables), expected)


def test_pivoted_stats(spark, tables, matches):
    expected = build_expected_rows(
        matches, lambda match: [plain.parse_stats(match.pages["stats"])]
    )
    assert_same_rows(extraction.pivot_match_stats(spark, tables), expected)


def test_unknown_labels(spark, tables, matches):
    pages_by_label = {}
    for row in build_expected_rows(
        matches, lambda match: plain.stat_rows(match.pages["stats"])
    ):
        pages_by_label.setdefault(plain.normalize_label(row["stat_label"]), []).append(
            matches[row["match_id"]].latest["stats"]
        )
    expected = [
        {
            "folded_label": label,
            "stat_rows": len(pages),
            "match_count": len({page["match_id"] for page in pages}),
            "first_seen": min(page["fetched_at"] for page in pages),
            "last_seen": max(page["fetched_at"] for page in pages),
        }
        for label, pages in pages_by_label.items()
        if label not in STAT_LABELS
    ]
    assert_same_rows(extraction.unknown_stat_labels(spark, tables), expected)


def test_lineups(spark, tables, matches):
    expected = build_expected_rows(
        matches, lambda match: plain.parse_lineups(match.pages["lineups"])
    )
    for row in expected:
        row.update(
            {f"line_{index}": line for index, line in enumerate(row.pop("lines"))}
        )
    assert_same_rows(extraction.extract_lineups(spark, tables), expected)


def test_result_odds(spark, tables, matches):
    matches_with_odds = {
        key: match
        for key, match in matches.items()
        if match.latest.keys() & {"result", "double_chance"}
    }
    assert_same_rows(
        extraction.extract_result_odds(spark, tables),
        build_expected_rows(matches_with_odds, lambda match: [result_odds(match)]),
    )


def test_line_odds(spark, tables, matches):
    assert_same_rows(
        extraction.extract_line_odds(spark, tables),
        build_expected_rows(matches, line_odds),
    )


def test_errors(spark, tables, matches):
    assert_same_rows(
        extraction.extraction_errors(spark, tables),
        build_expected_rows(matches, plain.Match.errors),
    )


def test_ingested_matches(spark, tables, matches):
    seasons = {
        row["match_id"]: row["season"]
        for row in run_reference_sql(tables, "plan_match_fetches")
    }
    expected = []
    for match_id, match in matches.items():
        if match_id not in seasons or not match.header:
            continue
        row = {
            "match_id": match_id,
            "season": seasons[match_id],
            **match.header,
            **result_odds(match),
        }
        row |= plain.parse_stats(match.pages["stats"]) or dict.fromkeys(
            both_sides(*PAGE_STATS)
        )
        lineups = (
            plain.parse_lineups(match.pages["lineups"])
            or [{"formation": None, "lines": [None] * 6}] * 2
        )
        row |= {
            f"team_{side}_{field}": lineup[field]
            for side, lineup in enumerate(lineups, 1)
            for field in ("formation", "lines")
        }
        row |= {
            f"{tab}_lines": len(plain.parse_line_odds(match.pages[tab]))
            for tab in ("totals", "handicap")
        }
        expected.append({**row, "failed_stages": len(match.errors())})
    assert expected
    assert_same_rows(collection.ingest_match_pages(spark, tables), expected)


def test_collection_accounts_for_every_id(spark, tables, matches):
    existing_lines = run_reference_sql(tables, "season_list_lines")
    existing_ids = {line["match_id"] for line in existing_lines}
    stored_ids = {
        row["match_id"]
        for row in read_table_rows(tables, "raw_matches")
        if row["match_date"] is not None
    }
    lines = sorted(
        existing_lines + run_reference_sql(tables, "discover_match_ids"),
        key=lambda line: line["season"],
        reverse=True,
    )
    seasons = {
        line["match_id"].strip(): line["season"]
        for line in lines
        if line["match_id"].strip()
    }
    count_columns = (
        "listed",
        "newly_listed",
        "stored_before",
        "stored_now",
        "failed",
        "awaiting_fetch",
    )
    expected = {
        season: {"season": season, **dict.fromkeys(count_columns, 0)}
        for season in seasons.values()
    }
    for match_id, season in seasons.items():
        fetch_status = (
            "awaiting_fetch"
            if match_id not in matches
            else "stored_now" if matches[match_id].header else "failed"
        )
        expected[season][
            "stored_before" if match_id in stored_ids else fetch_status
        ] += 1
        expected[season]["listed"] += 1
        expected[season]["newly_listed"] += match_id not in existing_ids
    assert_same_rows(collection.collect_seasons(spark, tables), expected.values())


def test_review_queue(spark, tables, matches):
    errors = run_reference_sql(tables, "parse_error_log")
    listed_ids = {
        line["match_id"] for line in run_reference_sql(tables, "review_list_lines")
    }
    expected = []
    for match_id in listed_ids | {
        error["match_id"] for error in errors if error["match_id"]
    }:
        match_errors = [error for error in errors if error["match_id"] == match_id]
        fetches = matches[match_id].fetches if match_id in matches else []
        headings = (
            plain.parse_competition(plain.parse(fetch["html"]))
            for fetch in reversed(fetches)
        )
        expected.append(
            {
                "match_id": match_id,
                "error_count": len(match_errors),
                "lowest_stage": min(
                    (error["stage"] for error in match_errors), default=None
                ),
                "last_logged_at": max(
                    (
                        error["logged_at"]
                        for error in match_errors
                        if error["logged_at"]
                    ),
                    default=None,
                ),
                "listed": match_id in listed_ids,
                "competition": next(
                    (heading for heading in headings if heading is not None), None
                ),
            }
        )
    assert_same_rows(quality.error_review_queue(spark, tables), expected)


def test_reconciled_line_odds(spark, tables, matches):
    key_columns = ("match_id", "market", "line_value")
    stored_odds = {
        tuple(row[name] for name in key_columns): row["odds"]
        for row in run_reference_sql(tables, "unpivot_markets")
    }
    page_odds = {}
    for row in build_expected_rows(matches, line_odds):
        line = (
            0.0
            if (row["market"], row["line_text"]) == ("handicap", "-")
            else plain.parse_number(row["line_text"])
        )
        markets = (
            ("above", "below")
            if row["market"] == "totals"
            else ("handicap_1", "handicap_2")
        )
        for market, price in zip(markets, (row["odds_1"], row["odds_2"])):
            if line is not None and price > 0:
                bet_key = (row["match_id"], market, line)
                page_odds[bet_key] = min(price, page_odds.get(bet_key, price))
    common_match_ids = {bet_key[0] for bet_key in stored_odds} & {
        bet_key[0] for bet_key in page_odds
    }
    expected = [
        {
            **dict(zip(key_columns, bet_key)),
            "stored_odds": stored_odds.get(bet_key),
            "page_odds": page_odds.get(bet_key),
            "finding": (
                "page_only"
                if bet_key not in stored_odds
                else "differs" if bet_key in page_odds else "stored_only"
            ),
        }
        for bet_key in stored_odds.keys() | page_odds.keys()
        if bet_key[0] in common_match_ids
        and stored_odds.get(bet_key) != page_odds.get(bet_key)
    ]
    assert expected
    assert_same_rows(quality.reconcile_line_odds(spark, tables), expected)


def test_streamed_headers(spark, tables, matches):
    null_header = dict.fromkeys(
        next(match.header for match in matches.values() if match.header)
    )

    def build_expected_state(match) -> list[dict]:
        page_id = match.latest.get("stats", {}).get("page_id")
        header_state = (
            "ok" if match.header else "waiting" if page_id is None else "failed"
        )
        progress = {
            "tabs_seen": len(match.latest),
            "page_id": page_id,
            "header_state": header_state,
        }
        return [progress | (match.header or null_header)]

    assert_same_rows(
        stream_page_headers(spark, tables),
        build_expected_rows(matches, build_expected_state),
    )


def test_extracts_full_header_when_stat_row_is_before_or_inside_it(spark, tmp_path):
    row = make_stat_row("Faule", "1", "2")
    unclosed_away_name_page = make_stats_page().replace("Away", f"Away {row} United")
    pages = [
        row + make_stats_page(),
        make_stats_page(home=f"Home {row}"),
        unclosed_away_name_page,
        row,
    ]
    fetches = [make_fetch(n, f"m{n}", "stats", page) for n, page in enumerate(pages)]
    parsed = plain.build_matches(fetches).items()
    expected = [
        {"match_id": key, **match.header} for key, match in parsed if match.header
    ]
    assert len(expected) == 3 and "United" in expected[2]["team_2"]
    tables = write_tables(tmp_path, match_pages=fetches)
    assert_same_rows(extraction.extract_headers(spark, tables), expected)
