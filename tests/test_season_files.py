"""Tests for the season file jobs, using Python's CSV reader as the reference."""

import csv
import io
import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest

from tests.helpers import (
    assert_same_rows,
    make_raw_match,
    collect_rows,
    read_table_rows,
    collect_values,
    write_tables,
)
from tests.plain_pages import parse_number
from touchline.plans.collection import (
    export_and_load_seasons,
    import_season_files,
    load_seasons,
    season_file_columns,
)
from touchline.schema import SIDES, TABLE_SCHEMAS, line_columns
from touchline.sources.store import Outputs

# Synthetic test files, some deliberately malformed.
EDGE_CASE_FILES = [
    (
        "football_2020_2021_data_1.csv",
        "\n,id,match_id,turn,team_1,goals_1,"
        '"bet_handicap-0.5, -1_1",bet_handicap-_1,bet_handicap-0_1\r\n'
        '0,0,a,2.0,"Two\r\nlines, ""quoted""",2.5,1.9,-1,\r\n'
        "\r\n"
        "1,1,,3,No id,1,,,\r\n"
        "2,2,short\r\n"
        '3,3,a, 4 ,5" nails,-,x,0,7\r\n'
        "4,4,long,1,X,1,1,1,1,1\r\n"
        '5,5,"b",99999999999,"",+3,,,',
    ),
    (
        "undated.csv",
        "date,match_id,team_1_line_2,bet_above_2.5,bet_aboveish\n1.1.2021, c ,7-7,1e1,3\n",
    ),
    ("football_2020_2021_data_2.csv", "match_id,only_in_a_header\n"),
    ("football_2020_2021_data_3.csv", "league\nNo id column\n"),
    ("football_2021_2022_data_1.csv", ""),
]


@pytest.fixture(scope="module")
def unusual(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("files"), season_files=EDGE_CASE_FILES)


@pytest.fixture(params=["sample", "unusual"])
def tables(request):
    return request.getfixturevalue(request.param)


def read_files(tables):
    """Yield each file's name, season, header and valid records keyed by record number."""
    for file in read_table_rows(tables, "season_files"):
        lines = [
            line for line in csv.reader(io.StringIO(file["body"], newline="")) if line
        ]
        header, *records = lines or [[]]
        complete_records = {
            n: dict(zip(header, record))
            for n, record in enumerate(records, 1)
            if len(record) == len(header)
        }
        years = re.search(r"(\d{4})_(\d{4})", file["file_name"])
        valid_records = {
            n: record
            for n, record in complete_records.items()
            if record.get("match_id")
        }
        yield file["file_name"], years and "-".join(
            years.groups()
        ), header, valid_records


def cast_value(text, data_type):
    if data_type == "string":
        return text or None
    value = parse_number(text)
    if data_type == "int" and value is not None:
        return int(value) if value.is_integer() and abs(value) < 2**31 else None
    return value


def test_import_matches_csv_reader(spark, tables):
    expected = []
    for file_name, season, _, records in read_files(tables):
        for record_no, record in records.items():
            raw_values = {**record, "match_date": record.get("date")}
            row = {
                name: cast_value(raw_values.get(name), data_type)
                for name, data_type in TABLE_SCHEMAS["raw_matches"].items()
            }
            del row["row_id"], row["market_cells"]
            row |= {
                f"team_{side}_lines": [row.pop(name) for name in line_columns(side)]
                for side in SIDES
            }
            market_columns = [
                name
                for name in record
                if name.startswith(("bet_above_", "bet_below_", "bet_handicap"))
            ]
            odds = [
                parse_number(record[name])
                for name in market_columns
                if parse_number(record[name]) is not None
            ]
            row |= {
                "market_cell_count": len(odds),
                "market_odds_max": max(odds, default=None),
            }
            expected.append(
                row | {"file_name": file_name, "record_no": record_no, "season": season}
            )
    assert_same_rows(import_season_files(spark, tables), expected)


def test_column_profile_matches_csv_reader(spark, tables):
    def normalize_name(name):
        return re.sub("^bet_handicap-_", "bet_handicap-0_", name)

    file_counts = Counter()
    non_empty_counts = Counter()
    numeric_counts = Counter()
    for _, season, header, records in read_files(tables):
        file_counts.update({(season, normalize_name(name)) for name in header if name})
        for record in records.values():
            non_empty_counts.update(
                (season, normalize_name(name)) for name, text in record.items() if text
            )
            numeric_counts.update(
                (season, normalize_name(name))
                for name, text in record.items()
                if parse_number(text) is not None
            )
    expected = [
        {
            "season": key[0],
            "column_name": key[1],
            "column_group": (
                key[1].split("_")[0]
                if key[1].startswith(("bet_", "team_"))
                else "other"
            ),
            "file_count": file_count,
            "filled_count": non_empty_counts[key],
            "number_count": numeric_counts[key],
            "value_kind": (
                "empty"
                if not non_empty_counts[key]
                else (
                    "numeric"
                    if non_empty_counts[key] == numeric_counts[key]
                    else "text"
                )
            ),
        }
        for key, file_count in file_counts.items()
    ]
    assert_same_rows(season_file_columns(spark, tables), expected)


def test_import_keeps_market_cells_quarantines_bad_records_and_overwrites(
    spark, unusual, tmp_path
):
    import_season_files(spark, unusual, tmp_path)
    assert import_season_files(spark, unusual, tmp_path).count() == 4

    outputs = Outputs(spark, tmp_path)
    quarantined = collect_values(
        outputs.table("malformed_records").read(), "record_no", "defect"
    )
    assert quarantined == [
        (1, "no_match_id"),
        (2, "no_match_id"),
        (3, "wrong_field_count"),
        (5, "wrong_field_count"),
    ]
    (first_row,) = collect_rows(
        outputs.table("imported_matches").read().filter("turn = 2")
    )
    assert first_row["market_cells"] == [
        {"cell_name": "bet_handicap-0.5, -1_1", "odds": 1.9},
        {"cell_name": "bet_handicap-_1", "odds": -1.0},
    ]


def test_unclosed_quote_quarantines_remaining_lines(spark, tmp_path):
    (tmp_path / "2020_2021.csv").write_text(
        '\ufeffmatch_id,goals_1\na,2.5\nb,2.0\nc,"1\nd,1\n'
    )
    loaded_df = load_seasons(spark, tmp_path, tmp_path / "out")
    assert collect_values(loaded_df, "match_id", "season", "goals_1") == [
        ("a", "2020-2021", None),
        ("b", "2020-2021", 2),
    ]
    malformed_df = Outputs(spark, tmp_path / "out").table("malformed_records").read()
    assert (
        collect_values(malformed_df, "file_name", "defect")
        == [("2020_2021.csv", "unclosed_quote")] * 2
    )


def as_loaded(row: dict) -> dict:
    def normalize_value(value):
        return (
            None
            if value == "" or isinstance(value, float) and not math.isfinite(value)
            else value
        )

    odds_by_cell = {
        cell["cell_name"]: normalize_value(cell["odds"])
        for cell in row["market_cells"] or []
        if cell
    }
    cell_names = sorted(
        name
        for name in odds_by_cell
        if odds_by_cell[name] is not None
        and re.match("bet_(above_|below_|handicap)", name or "")
    )
    loaded = {
        name: normalize_value(row[name])
        for name in row.keys() - {"row_id", "market_cells"}
    }
    for side in SIDES:
        loaded[f"team_{side}_lines"] = [loaded.pop(name) for name in line_columns(side)]
    loaded["season"] = row["season"]
    return loaded | {
        "cell_names": cell_names,
        "cell_odds": [odds_by_cell[name] for name in cell_names],
    }


def test_store_round_trips_through_csv(spark, small_sample, tmp_path):
    cells = [
        ("bet_above_1", 2.0),
        ('bet_handicap"1,\n2', 1e-9),
        ("bet_above_1", None),
        ("other", 1.0),
        (None, 1.0),
    ]
    edge_cases = {
        "season": "spring/ż",
        "fouls_1": 1e22,
        "fouls_2": math.inf,
        "bet_1": -1.0,
        "league": "",
    }
    rows = read_table_rows(small_sample, "raw_matches") + [
        make_raw_match(
            10**9,
            ' a,"b"\r\n\n',
            "\r",
            market_cells=[
                None,
                *({"cell_name": name, "odds": odds} for name, odds in cells),
            ],
            **edge_cases,
        ),
        {"row_id": -1, "match_id": "\ufeffstub ", "season": ""},
    ]
    tables = write_tables(tmp_path, raw_matches=rows)
    loaded_df = export_and_load_seasons(spark, tables, tmp_path / "out")
    stored_rows = sorted(
        read_table_rows(tables, "raw_matches"), key=lambda row: row["row_id"]
    )
    latest_by_id = {row["match_id"]: row for row in stored_rows}
    assert_same_rows(loaded_df, map(as_loaded, latest_by_id.values()))
    files = [file.name for file in Path(tmp_path, "out/season_csv").glob("*.csv")]
    assert (
        len(files) == len({row["season"] for row in rows})
        and "football_2020_2021_data.csv" in files
    )


def test_export_splits_season_into_multiple_files_with_headers(
    spark, small_sample, tmp_path
):
    stubs = [
        {"row_id": -n, "match_id": f"stub\n{n}", "season": season}
        for n, season in enumerate(["", "spring/ż", "21"], 1)
    ]
    tables = write_tables(
        tmp_path, raw_matches=read_table_rows(small_sample, "raw_matches") + stubs
    )
    loaded_df = export_and_load_seasons(spark, tables, tmp_path / "out", file_rows=40)
    stored_rows = sorted(
        read_table_rows(tables, "raw_matches"), key=lambda row: row["row_id"]
    )
    latest_by_id = {row["match_id"]: row for row in stored_rows}
    assert_same_rows(loaded_df, map(as_loaded, latest_by_id.values()))

    match_count = sum(row["season"] == "2020-2021" for row in latest_by_id.values())
    paths = Path(tmp_path, "out/season_csv").glob("football_2020_2021_data-*.csv")
    files = [list(csv.reader(io.StringIO(path.read_text("utf-8")))) for path in paths]
    assert len(files) == math.ceil(match_count / 40) > 1
    assert len({tuple(header) for header, *_ in files}) == 1
    assert max(len(records) for _, *records in files) < 60


def test_export_rejects_zero_file_rows_before_writing(spark, small_sample, tmp_path):
    with pytest.raises(ValueError, match="file_rows"):
        export_and_load_seasons(spark, small_sample, tmp_path, file_rows=0)
    assert not (tmp_path / "season_csv").exists()
