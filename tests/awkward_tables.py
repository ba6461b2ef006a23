"""Synthetic input tables with skewed keys and edge-case values.

One league, one team, one kick-off time, one price and one match id each account for about a third
of their table's rows.
"""

import random
from pathlib import Path

from tests.helpers import NOON, make_raw_match, write_tables
from touchline.schema import EXTRA_STATS, RETAINED_STATS, PRICES, SIDES, both_sides

NAN = float("nan")
SEASONS = ("2019-2020", "2021-2022", "2022-2023")
TEAMS = ("Ajax", "ajax", "Ajax ", "Żory", "Zory", "B, 'C'", "😀 FC", "～ FC", "")
LEAGUES = ("Crown League", "Crown Lg.", "Old", "Middle", "Łódź Liga", "a|b", None)
MALFORMED_DATES = (
    "31.02.2021 12:00",
    "01.03.2021 24:00",
    "1.3.2021 12:00",
    " 01.03.2021 12:00",
    "",
    None,
)
FORMATIONS = (
    "4 - 4 - 2",
    "4-4-2",
    "4-2-3-1",
    "10",
    "1-2-2-2-1-1-1",
    "0-20",
    "4 - 4 -",
    "?",
    "",
    None,
    None,
)
RATING_LINES = (
    "6.1-6.2-6.3-6.4",
    "7-7",
    "b/o-6.5",
    " 6.5 -+7--12.5",
    "",
    "5-5-5-5-5-5-5",
    "1e1-6.",
    None,
)
POSSESSIONS = (
    "55%",
    " 45% ",
    "50.5%",
    "49.5",
    "0%",
    "0",
    "%1%2",
    "-",
    "1e1",
    None,
    None,
)
ODDS = (
    2.0,
    2.0,
    2.0,
    2.0,
    1.0,
    1.2,
    1.6,
    1.23,
    1.005,
    2.675,
    3.0,
    3.5,
    4.6,
    0.004,
    0.0,
    -1.0,
    NAN,
    None,
)
CELL_NAMES = (
    "bet_above_2.5",
    "bet_above_2.5_1",
    "bet_above_2.50",
    "bet_above_2_2",
    "bet_above_2",
    "bet_below_2_2",
    "bet_below_+2",
    "bet_handicap-_1",
    "bet_handicap0_1",
    "bet_handicap-0_2",
    "bet_handicap-1_1",
    "bet_handicap+1_2",
    "bet_handicap-0.25_2",
    "bet_handicap-0.5, -1_1",
    "bet_above_-",
    "bet_aboveish",
    "BET_ABOVE_1",
    "bet_above_1\n",
    None,
)
TRACEBACK = "Traceback (most recent call last):\n  made up\nValueError"


def _biased_choice(rng: random.Random, hot_value, alternatives):
    return hot_value if rng.random() < 0.4 else rng.choice(alternatives)


def _random_match(rng: random.Random, row_id: int) -> dict:
    dates = [f"{day:02d}.03.2021 15:00" for day in range(1, 29)] + [
        "2021-03-14 15:00:01"
    ] * 3
    teams = [_biased_choice(rng, "Busy", TEAMS), rng.choice(TEAMS)]
    rng.shuffle(teams)
    row = make_raw_match(
        row_id,
        *teams,
        (rng.choice((0, 0, 1, 1, 2, 3, 7)), rng.randrange(3)),
        match_id=_biased_choice(
            rng, "m1", (f"m{row_id}",) * 8 + (f"m{row_id - 1}", f"m{row_id - 1} ")
        ),
        season=rng.choice(SEASONS),
        league=_biased_choice(rng, "Crown League", LEAGUES),
        match_date=(
            rng.choice(MALFORMED_DATES)
            if rng.random() < 0.05
            else _biased_choice(rng, dates[13], dates)
        ),
        turn=_biased_choice(rng, 1, (1, 1, 2, 3, None)),
    )
    if rng.random() < 0.06:
        row[rng.choice(("winner", "goals_1"))] = rng.choice((None, 1))
    row |= {name: rng.choice(ODDS) for name in PRICES}
    row |= {
        name: rng.choice((1.0, 2.0, 5.0, 8.5, NAN, None))
        for name in both_sides(*RETAINED_STATS)
    }
    row["expected_goals_1"] = rng.random()
    for side in SIDES:
        if row[f"team_{side}"] != "Zory":
            row[f"possession_{side}"] = rng.choice(POSSESSIONS)
            row[f"team_{side}_formation"] = _biased_choice(rng, "4-4-2", FORMATIONS)
        if row["goals_1"] != 7 and (row["season"], side) != (SEASONS[0], 2):
            row[f"team_{side}_line_0"] = rng.choice(("6.5", "7", "-1", "b/o", None))
            row |= {
                f"team_{side}_line_{line}": rng.choice(RATING_LINES)
                for line in range(1, 6)
            }
    cells = [
        {"cell_name": rng.choice(CELL_NAMES), "odds": rng.choice(ODDS)}
        for _ in range(14)
    ]
    row["market_cells"] = rng.choice((cells, cells, cells[:3] + [None], [], None))
    return row


def _random_fetch(rng: random.Random, fetch_id: int, match_ids: list[str]) -> dict:
    return {
        "fetch_id": fetch_id,
        "match_id": _biased_choice(rng, "m1", match_ids),
        "season": rng.choice(SEASONS),
        "fetched_at": NOON,
        **{name: rng.choice(POSSESSIONS) for name in both_sides("possession")},
        **{name: rng.choice(ODDS) for name in PRICES},
        **{
            name: rng.choice((3.0, 0.0, NAN, None, None))
            for name in both_sides(*EXTRA_STATS)
        },
    }


def _random_log(rng: random.Random, match_ids: list[str]) -> str:
    entries = []
    for _ in range(25):
        timestamp = rng.choice(
            (
                "2024-02-30 10:00:00,000",
                "2024-02-29 23:59:59,999",
                "2024-02-29 10:15:00,001",
            )
        )
        match_id = _biased_choice(rng, "m1", match_ids)
        message = rng.choice(
            (
                f"Exception_2 occured for id: {match_id};https://example.test/a\n{TRACEBACK}",
                f"Exception_04 occurred id:  {match_id} ; u;v. Error: id: x; y. Error: z\n"
                f"{TRACEBACK}\n\n",
                f"Exception_1 occurred without an id\n{TRACEBACK}\n\nThen:\n{TRACEBACK}",
                f"Exception_1 occurred; id: {match_id}\n{TRACEBACK}; id: y;",
                f"Exception_3 occurred id: ;\n{TRACEBACK}",
                f"Exception_5 occurred id: {match_id};no traceback",
                f"Exception_x occurred id: {match_id};u\n{TRACEBACK}",
                f"WARNING {timestamp} - Exception_1 occurred id: {match_id};u\n{TRACEBACK}",
            )
        )
        entries.append(f"{timestamp} - {message}")
    return "\n".join(entries).replace("\n", rng.choice(("\n", "\r\n")))


def write_edge_case_tables(input_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    matches = [_random_match(rng, row_id) for row_id in range(1, 901)]
    match_ids = [f"m{i}" for i in (*range(1, 60), *range(890, 930))] + ["m5 ", "M5"]
    fetches = [_random_fetch(rng, fetch_id, match_ids) for fetch_id in range(150)]
    id_list_filenames = (
        "football_2020_2021_ids.csv",
        "football_2019_2020_ids.csv",
        "football_20_21_ids.csv",
        "review_x.csv",
    )
    predictions = (0.0, 0.1, 0.3, 0.7, 1.1, 1.125, 1.5, -0.3, 12.0, NAN, None)
    listing_html = (
        '<div id="g_1_m1"><div id="g_1_ m900 "><div id="g_1_">'
        '<div id="g_1_cut\n"><DIV id="g_1_no">'
    )
    return write_tables(
        input_dir,
        raw_matches=rng.sample(matches + matches[:40], 940),
        refetched_rows=fetches + fetches[:20],
        league_aliases=[
            ("Crown Lg.", "Crown League"),
            ("Old", "Middle"),
            ("Middle", "New"),
        ],
        id_lists=[
            (
                rng.choice(id_list_filenames),
                _biased_choice(rng, "\tm999\r", [*match_ids, " "]),
                NOON,
            )
            for _ in range(300)
        ],
        removal_decisions=[
            (rng.choice(match_ids), rng.choice(("t", "t", "T", " t", "n", None)), NOON)
            for _ in range(80)
        ],
        scrape_logs=[(f"{i}.log", _random_log(rng, match_ids)) for i in range(6)]
        + [("empty.log", "")],
        goal_forecasts=[
            (
                _biased_choice(rng, "m2", match_ids),
                _biased_choice(rng, "busy", "abc"),
                *rng.choices((0, 1, 2, 11, None), k=2),
            )
            + tuple(rng.choices(predictions, k=2))
            for _ in range(600)
        ]
        + [("m2", "perfect", 1, 1, 1.0, 1.0)] * 2
        + [("m2", "single", 2, 0, 0.5, 1.0), ("m2", "unusable", None, 0, 0.5, 1.0)],
        listing_pages=[
            (filename, "https://example.test", NOON, html)
            for filename in (
                "a-2020-2021_wyniki.txt",
                "a-2020-2021_wyniki.txt",
                "1999-2000-2001.txt",
                "a.txt",
            )
            for html in (listing_html, "", None)
        ],
        league_catalogs=[
            (f"{i}.json", body)
            for i, body in enumerate(
                (
                    '{"football": [{"links": ["x/pl/a", "x/de/a", "x/pl/a", null,'
                    ' "bare", "x/end/", " p/q"]}]}',
                    '{"football": [{"links": ["x/pl/b"]}, {"links": ["x/pl/later"]}],'
                    ' "basketball": {"odd": 1}}',
                    '{"football": [{"links": ["x/pl/cut"]}], "basketball": ["x/',
                    '{"football": [{"links": ["x/pl/trailing"]}]} and more',
                    "{'football': [{'links': ['x/pl/quotes']}]}",
                    '{"football": []}',
                    '{"basketball": ["x/pl/hoops"]}',
                    "[1]",
                    "",
                )
            )
        ],
    )
