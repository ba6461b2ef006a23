"""Column groups and input table schemas.

Side 1 is the home team and side 2 the away team. Per-side column names are generated from a
template such as ``goals_{}``.
"""

SIDES = (1, 2)
DRAW, HOME_WIN, AWAY_WIN = OUTCOMES = (0, 1, 2)
LINEUP_SLOTS = 11
PITCH_LINES = 6

STORED_STATS = (
    "expected_goals",
    "possession",
    "goal_chances",
    "shots_on_target",
    "shots_off_target",
    "blocked_shots",
    "free_kicks",
    "offsides",
    "throw_ins",
    "goalkeeper_saves",
    "fouls",
    "red_cards",
    "attacks",
    "dangerous_attacks",
)
# Reported for too few matches to be imputed or used as features.
SPARSE_STATS = ("expected_goals", "blocked_shots", "free_kicks", "throw_ins")
RETAINED_STATS = tuple(
    name for name in STORED_STATS if name not in (*SPARSE_STATS, "possession")
)
# Present on match pages and in re-fetched rows, but not in the scraper's match table.
EXTRA_STATS = ("corner_kicks", "yellow_cards")
PAGE_STATS = STORED_STATS + EXTRA_STATS

RESULT_MARKETS = ("1", "x", "2", "1x", "12", "x2")
PRICES = tuple(f"bet_{market}" for market in RESULT_MARKETS)
SINGLE_PRICES = PRICES[:3]
DOUBLE_CHANCE_PRICES = PRICES[3:]

# Match page tabs; a tab's index is its extraction stage.
TABS = ("stats", "lineups", "result", "double_chance", "handicap", "totals")

FORMATION = "team_{}_formation"
HEADER_COLUMNS = (
    "match_id",
    "season",
    "kickoff",
    "league",
    "turn",
    "team_1",
    "team_2",
    "goals_1",
    "goals_2",
    "winner",
)


def both_sides(*names: str) -> list[str]:
    """Expand each name or template to home and away columns, e.g. ``goals`` to goals_1, goals_2."""
    templates = [name if "{}" in name else name + "_{}" for name in names]
    return [template.format(side) for template in templates for side in SIDES]


def line_columns(side: int) -> list[str]:
    """Return a side's rating column names, one per pitch line, starting with the goalkeeper."""
    return [f"team_{side}_line_{line}" for line in range(PITCH_LINES)]


def _columns_of_type(names, data_type: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


_DOCUMENT_SCHEMA = {"file_name": "string", "body": "string"}

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "raw_matches": {
        "row_id": "bigint",
        **_columns_of_type(["match_id", "season", "match_date", "league"], "string"),
        "turn": "int",
        **_columns_of_type(both_sides("team"), "string"),
        **_columns_of_type([*both_sides("goals"), "winner"], "int"),
        **_columns_of_type(both_sides(*STORED_STATS), "double"),
        **_columns_of_type(both_sides("possession"), "string"),
        **_columns_of_type([FORMATION.format(1), *line_columns(1)], "string"),
        **_columns_of_type([FORMATION.format(2), *line_columns(2)], "string"),
        **_columns_of_type(PRICES, "double"),
        "market_cells": "array<struct<cell_name: string, odds: double>>",
    },
    "refetched_rows": {
        "fetch_id": "bigint",
        **_columns_of_type(["match_id", "season"], "string"),
        "fetched_at": "timestamp",
        **_columns_of_type(both_sides("possession"), "string"),
        **_columns_of_type([*PRICES, *both_sides(*EXTRA_STATS)], "double"),
    },
    "match_pages": {
        "page_id": "bigint",
        **_columns_of_type(["match_id", "season", "tab", "url"], "string"),
        "fetched_at": "timestamp",
        "html": "string",
    },
    "listing_pages": {
        **_columns_of_type(["file_name", "url"], "string"),
        "fetched_at": "timestamp",
        "html": "string",
    },
    "id_lists": {
        "file_name": "string",
        "line_text": "string",
        "appended_at": "timestamp",
    },
    "removal_decisions": {
        "match_id": "string",
        "answer": "string",
        "decided_at": "timestamp",
    },
    "goal_forecasts": {
        **_columns_of_type(["match_id", "model_name"], "string"),
        **_columns_of_type(both_sides("goals"), "int"),
        **_columns_of_type(both_sides("pred"), "double"),
    },
    "league_aliases": {"old_name": "string", "league": "string"},
    "season_files": _DOCUMENT_SCHEMA,
    "league_catalogs": _DOCUMENT_SCHEMA,
    "scrape_logs": _DOCUMENT_SCHEMA,
}
# Additional columns that are preserved if the upstream job wrote them.
OPTIONAL_COLUMNS = {"raw_matches": _columns_of_type(both_sides(*EXTRA_STATS), "double")}


def table_schema(table: str) -> str:
    """Return an input table's schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_SCHEMAS[table].items()
    )
