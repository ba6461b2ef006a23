"""The streams end with the same tables however their input is ordered, cut, stopped or replayed."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    NOON,
    add_parquet_file,
    assert_same_rows,
    list_data_files,
    create_df,
    make_raw_match,
    run_reference_sql,
    stopping_before,
    read_table_rows,
    collect_values,
    write_tables,
)
from touchline.schema import TABLE_SCHEMAS, table_schema
from touchline.sources.store import Outputs, Table
from touchline.streaming import jobs, runner
from touchline.streaming.runner import Pace

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
STREAMS = {
    jobs.stream_new_match_ids: "id_lists",
    jobs.stream_page_headers: "match_pages",
    jobs.stream_refetch_upsert: "refetched_rows",
    jobs.stream_team_totals: "raw_matches",
    jobs.stream_error_counts: "scrape_logs",
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_shuffled_arrival_with_a_replayed_batch(
    spark, small_sample, tmp_path, monkeypatch, job
):
    streamed = STREAMS[job]
    source = tmp_path / "in"
    out = tmp_path / "out"
    for table in TABLE_SCHEMAS.keys() - {streamed}:
        add_parquet_file(source, table, read_table_rows(small_sample, table))
    rows = read_table_rows(small_sample, streamed)
    if streamed != "scrape_logs":
        rows += rows[::3]
    random.Random(1).shuffle(rows)

    add_parquet_file(source, streamed, rows[0::3])
    job(spark, source, out, ONE_FILE_PER_BATCH)
    add_parquet_file(source, streamed, rows[1::3])
    add_parquet_file(source, streamed, rows[2::3])

    put = Table.put

    def put_and_stop(*arguments):
        put(*arguments)
        raise RuntimeError("stopped before Spark has recorded the batch")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "put", put_and_stop)
        job(spark, source, out, ONE_FILE_PER_BATCH)

    assert_same_rows(
        job(spark, source, out, ONE_FILE_PER_BATCH), job(spark, small_sample)
    )


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_stream_may_start_before_its_first_file(spark, small_sample, tmp_path, job):
    for table in TABLE_SCHEMAS.keys() - {STREAMS[job]}:
        add_parquet_file(tmp_path, table, [])
    assert job(spark, tmp_path, tmp_path / "out").isEmpty()
    add_parquet_file(
        tmp_path, STREAMS[job], read_table_rows(small_sample, STREAMS[job])
    )
    assert not job(spark, tmp_path, tmp_path / "out").isEmpty()


def test_a_correction_withdraws_what_the_older_row_added(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        raw_matches=[
            make_raw_match(2, match_id="m"),
            make_raw_match(3, "C", "D", match_id="n"),
        ],
    )
    add_parquet_file(
        tmp_path,
        "raw_matches",
        [
            make_raw_match(4, "A", "E", (0, 0), match_id="m"),
            make_raw_match(5, match_id="n", winner=None),
        ],
    )
    add_parquet_file(
        tmp_path, "raw_matches", [make_raw_match(1, "Late", "Comer", match_id="m")]
    )
    totals = jobs.stream_team_totals(spark, tables, pace=ONE_FILE_PER_BATCH)
    assert collect_values(totals, "team", "played", "points") == [
        ("A", 1, 1),
        ("E", 1, 1),
    ]


def test_a_late_old_fetch_fills_only_what_newer_ones_left_open(spark, tmp_path):
    def fetched(fetch_id, **values):
        return [
            {
                "fetch_id": fetch_id,
                "match_id": "new",
                "season": f"season {fetch_id}",
                **values,
            }
        ]

    tables = write_tables(tmp_path, refetched_rows=fetched(2, bet_1=2.0, bet_x=0.0))
    add_parquet_file(tmp_path, "refetched_rows", fetched(3, bet_2=3.0))
    add_parquet_file(
        tmp_path, "refetched_rows", fetched(1, bet_1=9.0, bet_x=9.0, bet_2=9.0)
    )
    store = jobs.stream_refetch_upsert(spark, tables, pace=ONE_FILE_PER_BATCH)
    assert collect_values(store, "season", "bet_1", "bet_x", "bet_2") == [
        ("season 3", 2.0, 9.0, 3.0)
    ]
    assert_same_rows(store, run_reference_sql(tables, "stream_refetch_upsert"))


@pytest.mark.parametrize(
    "job",
    [jobs.stream_new_match_ids, jobs.stream_error_counts],
    ids=lambda job: job.__name__,
)
def test_streams_read_folders_of_plain_files(spark, small_sample, tmp_path, job):
    folder = tmp_path / STREAMS[job]
    folder.mkdir()
    for row in read_table_rows(small_sample, STREAMS[job]):
        with open(folder / row["file_name"], "a", encoding="utf-8", newline="") as file:
            file.write(row["body"] if "body" in row else row["line_text"] + "\n")
    add_parquet_file(
        tmp_path, "raw_matches", read_table_rows(small_sample, "raw_matches")
    )
    expected = run_reference_sql(small_sample, job.__name__)
    assert expected
    assert_same_rows(job(spark, tmp_path), expected)


def test_a_stream_refuses_a_table_that_is_replaced_as_a_whole(spark, tmp_path):
    Outputs(spark, tmp_path).save(
        "raw_matches", create_df(spark, table_schema("raw_matches"), [])
    )
    with pytest.raises(ValueError, match="can't be read as a stream"):
        jobs.stream_team_totals(spark, tmp_path)


def test_state_is_kept_off_the_heap(spark, tmp_path):
    tables = write_tables(
        tmp_path, refetched_rows=[{"fetch_id": 1, "match_id": "m", "season": "s"}]
    )
    jobs.stream_refetch_upsert(spark, tables, tmp_path / "out")
    assert "RocksDB" in (tmp_path / "out/live_matches_progress/offsets/0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_totals_live_in_the_state_and_only_changed_seasons_are_published(
    spark, tmp_path
):
    rows = [
        make_raw_match(1),
        make_raw_match(2, "A", "C"),
        make_raw_match(3, season="2021-2022"),
    ]
    tables = write_tables(tmp_path, raw_matches=rows)
    out = tmp_path / "out"
    jobs.stream_team_totals(spark, tables, out, expected_matches=10**9)
    for file, _ in list_data_files(out / "team_totals_changes"):
        file.write_text("deliberately corrupted for the test")
    untouched = list_data_files(out / "team_totals/season=2021-2022")

    corrections = [
        make_raw_match(n, "A", "D", (n, 9), match_id="m1") for n in range(4, 10)
    ]
    add_parquet_file(tmp_path, "raw_matches", corrections)
    with stopping_before("team_totals"):
        jobs.stream_team_totals(spark, tables, out)
    jobs.stream_team_totals(spark, tables, out)
    published = spark.read.parquet(f"{out}/team_totals").filter("season = '2020-2021'")
    assert collect_values(published, "team", "goals_scored", "points") == [
        ("A", 10, 4),
        ("C", 0, 0),
        ("D", 9, 1),
    ]
    assert untouched and untouched < list_data_files(out / "team_totals")


def test_repeated_ids_are_dropped_without_reading_the_queue(spark, tmp_path):
    def listed(*ids):
        return [("football_2020_2021_ids.csv", match_id, NOON) for match_id in ids]

    tables = write_tables(
        tmp_path, raw_matches=[make_raw_match(1)], id_lists=listed("a", " a")
    )
    jobs.stream_new_match_ids(spark, tables, tmp_path / "out")
    for file, _ in list_data_files(tmp_path / "out/fetch_queue"):
        file.write_text("deliberately corrupted for the test")
    add_parquet_file(tmp_path, "id_lists", listed("a", "b", "m1"))
    jobs.stream_new_match_ids(spark, tables, tmp_path / "out")
    assert collect_values(
        spark.read.parquet(f"{tmp_path}/out/fetch_queue/batch=1"), "match_id"
    ) == ["b"]


def test_a_running_stream_publishes_between_its_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "_SECONDS_BETWEEN_PUBLISHING", 1)
    fetch = {"fetch_id": 1, "match_id": "m1", "season": "s", "bet_1": 2.0}
    tables = write_tables(
        tmp_path, raw_matches=[make_raw_match(1)], refetched_rows=[fetch]
    )
    session = spark.newSession()
    out = tmp_path / "out"
    deadline = time.monotonic() + 180
    live = Outputs(spark, out).table("live_matches")
    with ThreadPoolExecutor(1) as pool:
        pace = Pace(interval="1 second")
        running = pool.submit(jobs.stream_refetch_upsert, session, tables, out, pace)
        while not (live.source() or running.done() or time.monotonic() > deadline):
            time.sleep(0.2)
        was_published = bool(live.source())
        for query in session.streams.active:
            query.stop()
        assert was_published and collect_values(running.result(), "bet_1") == [2]
