"""Tests for reading the supported input formats and writing outputs safely."""

import csv
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, expr

from tests.helpers import assert_same_rows, list_data_files, create_df, collect_values
from touchline.concurrency import run_concurrently
from touchline.plans import collection, extraction
from touchline.scratch import (
    CHECKPOINT_DIR,
    materialize,
    get_checkpoint_dir,
    temporary_steps,
)
from touchline.sources.store import Outputs
from touchline.sources.tables import read_table


def put(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, tmp_path / "out")


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "season string, value int", rows)


def test_jobs_read_raw_file_directories(spark, tmp_path):
    put(
        tmp_path / "league_catalogs/links.json",
        '﻿{"football": [\n{"links": ["site/pl/żółta"]}]}',
    )
    put(
        tmp_path / "listing_pages/pl/a-2020-2021_wyniki.txt",
        '<div id="g_1_ab">\n<div id="g_1_cd">',
    )
    put(tmp_path / "listing_pages/de/a-2020-2021_wyniki.txt", '<div id="g_1_ab">')
    put(tmp_path / "id_lists/football_2020_2021_ids.csv", "ab\r\n\r\n cd \r\nab")
    # Synthetic log entry.
    log_entry = (
        "2024-01-02 03:04:05,678 - Exception_2 occured for id: ab;url\n"
        "Traceback (most recent call last):\n  x"
    )
    put(tmp_path / "scrape_logs/debug.log", log_entry)

    assert set(
        collect_values(collection.plan_listing_fetches(spark, tmp_path), "league_slug")
    ) == {"żółta"}
    discovered_df = collection.discover_match_ids(spark, tmp_path)
    assert collect_values(discovered_df, "match_id", "occurrences") == [
        ("ab", 2),
        ("cd", 1),
    ]
    assert (
        collect_values(collection.plan_match_fetches(spark, tmp_path), "match_id")
        == ["ab"] * 6 + ["cd"] * 6
    )
    assert collect_values(
        extraction.parse_error_log(spark, tmp_path), "file_name", "url"
    ) == [("debug.log", "url")]


def test_missing_table_raises_unless_missing_ok(spark, tmp_path):
    assert read_table(spark, tmp_path, "raw_matches", missing_ok=True).count() == 0
    with pytest.raises(AnalysisException):
        read_table(spark, tmp_path, "raw_matches")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_files = materialize(spark.range(3)).inputFiles()
    assert checkpoint_files and all(
        spark.conf.get(CHECKPOINT_DIR) in path for path in checkpoint_files
    )


def test_temporary_steps_removes_only_its_own_checkpoints(spark):
    def write_checkpoint() -> Path:
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    existing_file = write_checkpoint()
    with temporary_steps(spark):
        temp_files = [write_checkpoint(), *run_concurrently(spark, [write_checkpoint])]
        assert all(file.exists() for file in temp_files)
    assert existing_file.exists() and write_checkpoint().exists()
    assert not any(file.exists() for file in temp_files)


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(cluster_session)


def test_table_preserves_schema_even_when_empty(outputs, pairs):
    table = outputs.season_table("t")
    input_df = pairs(("2020", 1), ("ż/b=c %", 2), (None, 3), ("", 4))
    assert table.replace(input_df).read().dtypes == input_df.dtypes
    assert_same_rows(outputs.table("t").read(), input_df)
    assert table.replace(pairs()).read().dtypes == input_df.dtypes
    assert table.read().isEmpty()


def test_season_filter_prunes_partitions(outputs, pairs):
    table = outputs.season_table("t").replace(pairs(("2020-2021", 1), ("2021-2022", 2)))
    for pruned_file in Path(table.path).glob("season=2020-2021/*.parquet"):
        pruned_file.write_text("deliberately corrupted for the test")
    assert collect_values(table.read().filter("season = '2021-2022'"), "value") == [2]


def test_replace_supports_self_overwrite_and_drops_stale_partitions(
    spark, outputs, pairs
):
    table = outputs.season_table("t").replace(pairs(("a", 1), ("b", 2)))
    table.replace(table.read().withColumn("value", col("value") * 10))
    assert collect_values(table.read(), "value") == [10, 20]
    table.replace(table.read().filter("value = 20"))
    assert collect_values(spark.read.parquet(table.path), "season", "value") == [
        ("b", 20)
    ]


def test_partition_overwrite_preserves_other_partitions(spark, outputs, pairs):
    table = outputs.season_table("t").replace_partitions(
        pairs(("a", 1), ("b/=c", 2), ("d", 3))
    )
    unchanged_files = list_data_files(f"{table.path}/season=a")
    table.replace_partitions(pairs(("b/=c", 4), ("e", 5))).replace_partitions(pairs())
    assert unchanged_files and unchanged_files < list_data_files(table.path)
    parquet_df = spark.read.parquet(table.path)
    assert collect_values(parquet_df, "season", "value") == [
        ("a", 1),
        ("b/=c", 4),
        ("d", 3),
        ("e", 5),
    ]

    table.replace(pairs(("e", 6)), where=col("season").isin("d", "e"))
    assert collect_values(table.read(), "value") == [1, 4, 6]
    with pytest.raises(Exception, match="stopped"):
        failing_expr = expr("int(raise_error('stopped'))")
        table.replace_partitions(table.read().withColumn("value", failing_expr))
    assert collect_values(table.read(), "value") == [1, 4, 6]


def test_save_does_not_overwrite_non_output_directory(outputs, pairs):
    user_file = Path(put(Path(outputs.path, "t/notes.txt"), "mine"))
    with pytest.raises(FileExistsError):
        outputs.save("t", pairs(("a", 1)))
    assert user_file.read_text() == "mine"


def test_failed_write_leaves_table_unchanged(outputs, pairs, spark):
    table = outputs.table("t").replace(pairs(("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(1).selectExpr(
                "'b' AS season", "int(raise_error('stopped')) AS value"
            )
        )
    assert collect_values(table.read(), "value") == [1]
    assert collect_values(table.replace(pairs(("b", 2))).read(), "value") == [2]


def test_rewritten_batch_is_replaced_and_uncommitted_batch_is_ignored(outputs, pairs):
    table = outputs.season_table("t")
    for batch_id, rows in [(0, [("a", 1)]), (1, []), (2, [("b", 2)]), (2, [("c", 3)])]:
        table.put(pairs(*rows), batch_id)
    put(
        Path(table.path, "batch=3/season=d/part-0.parquet"),
        "deliberately corrupted for the test",
    )
    assert table.next_batch() == 3 and collect_values(
        outputs.table("t").read(), "value"
    ) == [1, 3]
    assert collect_values(table.read(range(1, 3)), "batch", "value") == [(2, 3)]


def test_csv_export_writes_arrays_as_json(spark, outputs):
    df = create_df(
        spark, "team string, players array<double>", [(' A, "B" ', [6.5, None])]
    )
    (csv_file,) = Path(outputs.export("lineups", df, "csv")).glob("*.csv")
    assert list(csv.reader(csv_file.read_text().splitlines())) == [
        ["team", "players"],
        [' A, "B" ', "[6.5,null]"],
    ]
