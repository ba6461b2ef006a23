"""Match collection: plan fetches, ingest fetched pages and import season files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, count, isnotnull, sort_array

from touchline import site
from touchline.concurrency import run_concurrently
from touchline.functions.expressions import count_where
from touchline.operators import crawl, extraction, season_export, season_files
from touchline.operators.groups import repeat_rows
from touchline.operators.screening import split_by_bloom_filter
from touchline.operators.tallies import ExtractionErrorCounts
from touchline.plans.inputs import load_current_rows
from touchline.scratch import materialize, temporary_steps
from touchline.sources import season_csv
from touchline.sources.store import Outputs, replace_concurrently
from touchline.sources.tables import read_table, read_texts


def plan_listing_fetches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the result pages to fetch, one per catalogued league and season.

    Writes ``listing_fetches``, and the catalogs with malformed JSON to ``unreadable_catalogs``.
    """
    outputs = Outputs(spark, output_dir)
    catalogs = read_table(spark, input_dir, "league_catalogs")
    outputs.table("unreadable_catalogs").replace(crawl.unreadable_catalogs(catalogs))
    return outputs.save(
        "listing_fetches", crawl.build_listing_urls(crawl.league_links(catalogs))
    )


def discover_match_ids(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append match IDs from saved result pages to each season's list and count their occurrences.

    The lists are stored in ``discovered_ids``. Runs are incremental: ``processed_listings`` tracks
    the processed pages, so later runs only append IDs from new pages.
    """
    outputs = Outputs(spark, output_dir)
    id_lists = outputs.id_lists("discovered_ids", "season")
    processed_table = outputs.table("processed_listings")

    listings = crawl.read_listings(read_texts(spark, input_dir, "listing_pages"))
    processed_pages = processed_table.read() if processed_table.exists() else None
    new_pages = materialize(crawl.unseen_listings(listings, processed_pages))
    match_ids = crawl.extract_match_ids(repeat_rows(new_pages, "copies"))

    # Mark pages as processed last, under the same batch ID. If the run fails before then, the
    # retry overwrites this batch of the ID lists instead of appending duplicates.
    batch_id = processed_table.next_batch()
    id_lists.put(match_ids.select("season", "match_id"), batch_id)
    processed_table.put(new_pages.select("page_key", "copies"), batch_id)

    return (
        id_lists.read()
        .groupBy("season", "match_id")
        .agg(
            crawl.season_list_name("season").alias("list_name"),
            count("*").alias("occurrences"),
        )
    )


def _load_pending_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    listed_matches = crawl.listed_matches(
        crawl.season_list_lines(read_table(spark, input_dir, "id_lists"))
    )
    return crawl.pending_matches(
        listed_matches, read_table(spark, input_dir, "raw_matches", missing_ok=True)
    )


def plan_match_fetches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the six pages to fetch for every listed match that is not stored yet.

    Writes ``match_fetches``. Before the first crawl, ``raw_matches`` may not exist.
    """
    fetches = crawl.build_match_urls(_load_pending_matches(spark, input_dir))
    return Outputs(spark, output_dir).save("match_fetches", fetches)


def _ingest_pending_matches(
    pending: DataFrame, fetched_pages: DataFrame, outputs: Outputs, bookmaker: str
) -> DataFrame:
    """Ingest pending matches not stored by a previous run and return all ingested matches."""
    match_table = outputs.season_table("ingested_matches")
    line_odds_table = outputs.season_table("ingested_line_odds")
    error_table = outputs.table("ingest_errors")
    if match_table.exists():
        pending = crawl.pending_matches(pending, match_table.read())
    # Apply the Bloom filter and parse pages map-side, so the exact join shuffles only parsed
    # values, from at most one page per match and tab.
    pending = materialize(pending)
    candidate_pages, _ = split_by_bloom_filter(
        fetched_pages.drop("season"), pending, "match_id"
    )
    parsed_pages = extraction.read_latest_pages(candidate_pages, bookmaker=bookmaker)
    pages = materialize(parsed_pages.join(pending, "match_id"))

    accepted_matches = extraction.accepted_pages(pages).select("match_id", "season")
    new_odds = extraction.extract_line_odds(pages).join(accepted_matches, "match_id")
    errors = extraction.extraction_errors(pages)
    if error_table.exists():
        errors = error_table.read().join(pages, "match_id", "anti").unionByName(errors)

    def write_errors() -> None:
        error_counter = ExtractionErrorCounts(errors)
        error_table.replace(error_counter.rows)
        outputs.table("ingest_error_counts").replace(error_counter.error_counts())

    # Write the matches last. They stay pending until then, so a retry repeats the other writes
    # and overwrites the odds under the same batch ID.
    batch_id = match_table.next_batch()
    matches, *_ = run_concurrently(
        pages.sparkSession,
        [
            partial(extraction.assemble_matches, pages),
            partial(line_odds_table.put, new_odds, batch_id),
            write_errors,
        ],
    )
    return match_table.put(matches, batch_id).read()


def ingest_match_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    bookmaker: str = site.BOOKMAKER,
) -> DataFrame:
    """Parse the fetched pages of pending matches into match rows, line odds and errors.

    Appends to ``ingested_matches`` and ``ingested_line_odds``, and updates ``ingest_errors``.
    ``ingest_error_counts`` holds error counts by tab and reason, collected during that write.
    A match without a parseable header is not stored and is retried on the next run.
    """
    pages = read_texts(spark, input_dir, "match_pages")
    pending = _load_pending_matches(spark, input_dir)
    with temporary_steps(spark):
        return _ingest_pending_matches(
            pending, pages, Outputs(spark, output_dir), bookmaker
        )


def collect_seasons(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    bookmaker: str = site.BOOKMAKER,
) -> DataFrame:
    """Discover match IDs, ingest new matches and report collection progress for all listed IDs.

    Writes the extended ``season_ids`` lists, the outputs of ``ingest_match_pages``, and the
    remaining ``match_fetches``.
    """
    outputs = Outputs(spark, output_dir)
    listings = crawl.read_listings(read_texts(spark, input_dir, "listing_pages"))
    listed_matches = crawl.extend_season_lists(
        read_table(spark, input_dir, "id_lists"), crawl.extract_match_ids(listings)
    )
    raw_matches = read_table(spark, input_dir, "raw_matches", missing_ok=True)
    listed_matches = materialize(
        crawl.flag_matches(listed_matches, stored_before=crawl.stored_ids(raw_matches))
    )
    outputs.id_lists("season_ids", "season").replace(
        listed_matches.select("season", "match_id")
    )

    pending = listed_matches.filter("NOT stored_before").select("match_id", "season")
    with temporary_steps(spark):
        ingested = _ingest_pending_matches(
            pending, read_texts(spark, input_dir, "match_pages"), outputs, bookmaker
        )
    outputs.table("match_fetches").replace(
        crawl.build_match_urls(crawl.pending_matches(pending, ingested))
    )

    pages = read_table(spark, input_dir, "match_pages")
    return crawl.collection_progress(
        crawl.flag_matches(listed_matches, stored_now=ingested, fetched=pages)
    )


def _import_records(records: DataFrame, outputs: Outputs) -> DataFrame:
    match_table = outputs.season_table("imported_matches")
    replace_concurrently(
        {
            match_table: season_files.typed_matches(records),
            outputs.table("malformed_records"): season_files.malformed_records(records),
        }
    )
    return season_files.pack_rating_lines(match_table.read())


def import_season_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read season CSV files with differing schemas into one typed match table.

    Writes ``imported_matches`` with every market cell, and ``malformed_records``. In the returned
    rows, the cells are replaced by the count and maximum of each match's market odds.
    """
    records = season_files.read_records(read_texts(spark, input_dir, "season_files"))
    imported = _import_records(records, Outputs(spark, output_dir))
    market_summary = {
        "market_cell_count": count_where("market_cells.odds", isnotnull),
        "market_odds_max": array_max("market_cells.odds"),
    }
    return imported.withColumns(market_summary).drop("market_cells")


def load_seasons(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load season CSV files of any size from the input directory into one match table.

    Each file is split across tasks and parsed using its own header. Writes the same tables as
    ``import_season_files``. The returned rows list the names and odds of their market cells.
    """
    with temporary_steps(spark):
        records = season_files.read_line_records(
            season_csv.read_lines(spark, str(input_dir))
        )
        imported = _import_records(records, Outputs(spark, output_dir))
    cells = sort_array(F.filter("market_cells", lambda cell: cell["odds"].isNotNull()))
    columns = imported.drop(
        "file_name", "record_no", "season", "match_id", "market_cells"
    ).columns
    return imported.select(
        "match_id",
        "season",
        *columns,
        cells["cell_name"].alias("cell_names"),
        cells["odds"].alias("cell_odds"),
    )


def export_and_load_seasons(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    file_rows: int | None = None,
) -> DataFrame:
    """Export the match store as one wide CSV file per season, then reload the files.

    Files are written to ``season_csv`` and reloaded with ``load_seasons``. Each file is written by
    a single task, so set ``file_rows`` for large stores: each season is then split into numbered
    files of roughly that many rows, written in parallel, each with the season's header.
    """
    outputs = Outputs(spark, output_dir)
    with temporary_steps(spark):
        current_rows = materialize(load_current_rows(spark, input_dir, wide=True))
        lines = season_export.to_csv_lines(current_rows)
        if file_rows is None:
            lines_with_file_name = lines.withColumn(
                "file_name", season_csv.file_name_of("season")
            )
        else:
            lines_with_file_name = season_csv.in_numbered_files(
                lines, current_rows, file_rows
            )
        export_dir = outputs.folder("season_csv").claim()
        season_csv.write_files(lines_with_file_name, export_dir)
    return load_seasons(spark, export_dir, outputs.path)


def season_file_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the completeness and contents of each column in the season CSV files."""
    return season_files.column_profile(
        season_files.read_records(read_texts(spark, input_dir, "season_files"))
    )
