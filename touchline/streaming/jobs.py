"""Structured Streaming jobs.

No job uses a watermark, so late data is never dropped and the final tables don't depend on arrival
order, duplicates or batch boundaries. No micro-batch reads the output of an earlier one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from touchline.operators import cleaning, crawl, extraction, logs, quality, standings
from touchline.operators.selection import find_by_id
from touchline.plans.inputs import load_current_rows
from touchline.schema import both_sides
from touchline.scratch import materialize, temporary_steps
from touchline.sources.store import Outputs
from touchline.sources.tables import read_table, stream_table
from touchline.streaming.corrections import estimate_state_rows, to_weighted_changelog
from touchline.streaming.runner import Pace, run_upsert_stream, run_stream


def stream_new_match_ids(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append newly listed matches that aren't in the store to ``fetch_queue``, once per season.

    Ids are deduplicated using streaming state. The store is read once, when the stream first
    starts, and its ids are saved sorted in ``stored_ids`` so a small batch reads few row groups.
    """
    outputs = Outputs(spark, output_dir)
    queue = outputs.table("fetch_queue")
    stored_ids = outputs.table("stored_ids", sort_by="match_id")
    if not stored_ids.exists():
        with temporary_steps(spark):
            raw_matches = read_table(spark, input_dir, "raw_matches", missing_ok=True)
            stored_ids.replace(crawl.stored_ids(raw_matches))

    def enqueue_new_ids(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps(spark):
            listed_ids = materialize(batch_df)
            new_ids = listed_ids.join(
                find_by_id(stored_ids.read(), listed_ids), "match_id", "anti"
            )
            queue.put(new_ids.select(listed_ids.columns), batch_id)

    id_lists = stream_table(spark, input_dir, "id_lists", pace.files_per_batch)
    return run_stream(
        crawl.season_list_lines(id_lists).dropDuplicates(), queue, enqueue_new_ids, pace
    )


def stream_page_headers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert into ``page_headers`` as fetched pages arrive, including retries."""
    headers_table = Outputs(spark, output_dir).season_table("page_headers")
    pages = stream_table(spark, input_dir, "match_pages", pace.files_per_batch)
    header_states = extraction.header_states(extraction.read_pages(pages, ["header"]))
    return run_upsert_stream(header_states, headers_table, ["match_id"], pace).drop(
        "season"
    )


def stream_refetch_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert re-fetched values into ``live_matches``, a copy of the match store, as they arrive.

    The streaming state holds each column's latest valid value, so a late-arriving older fetch only
    fills columns that no newer fetch has set.
    """
    store = Outputs(spark, output_dir).season_table("live_matches")
    if not store.exists():
        store.replace(quality.with_refetch_columns(load_current_rows(spark, input_dir)))
    refetched = stream_table(spark, input_dir, "refetched_rows", pace.files_per_batch)
    updates = quality.get_latest_fetched_values(refetched)
    matches = run_upsert_stream(
        updates, store, ["match_id"], pace, quality.upsert_matches
    )
    return matches.select(
        "match_id", "season", "last_fetch_id", *quality.REFETCHED_COLUMNS
    )


def stream_team_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    expected_matches: int | None = None,
) -> DataFrame:
    """Incrementally update ``team_totals`` as match rows and their corrections arrive.

    The state holds each match's current result and each team's running totals. A newer row retracts
    the previous result and adds its own, if valid, so seasons are never re-aggregated. The state is
    sized once, from ``expected_matches`` or else the stored row count when the stream first starts.
    Greatly exceeding that size affects performance but not correctness.
    """
    outputs = Outputs(spark, output_dir)
    totals_table = outputs.season_table("team_totals")
    progress_dir = outputs.folder("team_totals_progress")
    if not progress_dir.source():
        stored_matches = read_table(spark, input_dir, "raw_matches", missing_ok=True)
        progress_dir.stamp(
            str(estimate_state_rows(expected_matches or stored_matches.count()))
        )
    raw_matches = stream_table(spark, input_dir, "raw_matches", pace.files_per_batch)
    normalized = cleaning.alias_leagues(
        raw_matches, read_table(spark, input_dir, "league_aliases")
    )
    result = when(
        cleaning.is_valid(), struct("season", "league", *both_sides("team", "goals"))
    )
    changes = to_weighted_changelog(
        normalized, "match_id", "row_id", result, int(progress_dir.source())
    )
    team_records = standings.team_records(changes, col("weight"))
    return run_upsert_stream(
        team_records, totals_table, standings.TEAM_SEASON_KEYS, pace, keep="played > 0"
    )


def stream_error_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Aggregate crawl errors by hour and stage into ``error_counts`` as log files arrive."""
    counts_table = Outputs(spark, output_dir).table("error_counts")
    log_files = stream_table(spark, input_dir, "scrape_logs", pace.files_per_batch)
    hourly_counts = logs.errors_per_hour(logs.parse_error_log(log_files))
    return run_upsert_stream(hourly_counts, counts_table, ["hour_start", "stage"], pace)
