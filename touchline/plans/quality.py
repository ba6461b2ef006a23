"""Data quality jobs for the match store: validation, audits, repairs and removals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, desc

from touchline.operators import (
    cleaning,
    crawl,
    extraction,
    leagues,
    logs,
    markets,
    quality,
    standings,
)
from touchline.operators.groups import skew_join, top_n_per_group
from touchline.operators.season_files import pack_rating_lines
from touchline.plans.inputs import (
    load_approved_removals,
    load_clean_matches,
    load_current_rows,
    load_errors,
    load_latest_pages,
)
from touchline.schema import (
    EXTRA_STATS,
    RETAINED_STATS,
    PRICES,
    SIDES,
    SPARSE_STATS,
    both_sides,
)
from touchline.scratch import materialize, temporary_steps
from touchline.sources.store import Outputs, replace_concurrently
from touchline.sources.tables import read_table, read_texts


def rejected_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the stored matches that fail validation, with their rejection reasons."""
    return cleaning.rejected_matches(load_current_rows(spark, input_dir))


def clean_matches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the stored matches as a validated, typed table with one row per match.

    Writes ``checked_matches`` in one pass, partitioned by status and season and including the
    market cells. The ``status=kept`` partition holds the valid matches, and ``status=rejected``
    quarantines the rest with their rejection reasons.
    """
    aliases = read_table(spark, input_dir, "league_aliases")
    validated = cleaning.validate_rows(load_current_rows(spark, input_dir), aliases)
    outputs = Outputs(spark, output_dir)
    checked = outputs.save(
        "checked_matches", validated, partition_by=["status", "season"]
    )
    return checked.filter("status = 'kept'").drop("market_cells", "rejection", "status")


def _write_refetch_lists(findings: DataFrame, outputs: Outputs) -> None:
    outputs.id_lists("refetch_ids", "rule_no", "season").replace(findings)


def audit_completeness(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check every stored match against the eight completeness rules.

    Writes the ids to re-fetch to ``refetch_ids``, one list per rule and season.
    """
    findings = materialize(
        quality.audit_completeness(load_current_rows(spark, input_dir))
    )
    _write_refetch_lists(findings, Outputs(spark, output_dir))
    return findings


def merge_refetched(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each re-fetched row to its stored match, without updating any values.

    Writes ``merged_matches`` with all columns from both sides of the join.
    """
    refetched = read_table(spark, input_dir, "refetched_rows")
    merged = quality.merge_refetched(load_current_rows(spark, input_dir), refetched)
    saved_df = Outputs(spark, output_dir).save("merged_matches", merged)
    shared_columns = ["season", *both_sides("possession"), *PRICES]
    return pack_rating_lines(saved_df).select(
        *(
            "fetch_id",
            "match_id",
            "row_id",
            "fetched_at",
            "match_date",
            "league",
            "turn",
        ),
        *both_sides("team", "goals"),
        "winner",
        *(
            array(*(f"{name}_{side}" for name in SPARSE_STATS)).alias(
                f"sparse_stats_{side}"
            )
            for side in SIDES
        ),
        *both_sides(*RETAINED_STATS),
        *(f"team_{side}_{part}" for side in SIDES for part in ("formation", "lines")),
        *(f"{name}_{suffix}" for name in shared_columns for suffix in "xy"),
        *both_sides(*EXTRA_STATS),
    )


def _repair_store(
    spark: SparkSession, input_dir: str, outputs: Outputs, missing_ok: bool = False
) -> DataFrame:
    table = outputs.season_table("repaired_matches")
    store = quality.with_refetch_columns(load_current_rows(spark, input_dir))
    if table.exists():
        # Preserve earlier repairs, unless the scraper has since stored a newer row for the match.
        newest_first = [desc("row_id"), desc("last_fetch_id")]
        store = top_n_per_group(
            store.unionByName(table.read().drop("change_kind")),
            ["match_id"],
            newest_first,
            1,
        )
    refetched = read_table(spark, input_dir, "refetched_rows", missing_ok)
    updates = quality.get_latest_fetched_values(refetched)
    return table.replace(quality.upsert_matches(store, updates)).read()


def upsert_refetched(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert re-fetched rows into a copy of the match store.

    Writes the copy to ``repaired_matches``. Returns the columns that a re-fetch can update.
    """
    repaired = _repair_store(spark, input_dir, Outputs(spark, output_dir))
    return repaired.select(
        "match_id", "season", *quality.REFETCHED_COLUMNS, "change_kind"
    )


def repair_and_reaudit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the store, repair it from re-fetched rows, audit again and report the difference.

    Writes ``repaired_matches``, and the ids that are still flagged to ``refetch_ids``.
    """
    outputs = Outputs(spark, output_dir)
    repaired = _repair_store(spark, input_dir, outputs)
    _write_refetch_lists(quality.audit_completeness(repaired), outputs)
    return quality.compare_audits(load_current_rows(spark, input_dir), repaired)


def team_season_statistics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average all sixteen statistics for and against each team, from the repaired store.

    Writes and then reads ``repaired_matches``, which includes corners and yellow cards.
    ``refetched_rows`` is optional if the store has already been refreshed.
    """
    repaired = _repair_store(
        spark, input_dir, Outputs(spark, output_dir), missing_ok=True
    )
    matches = cleaning.clean_rows(
        repaired, read_table(spark, input_dir, "league_aliases")
    )
    return standings.team_statistics(matches)


def audit_line_prices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find totals and handicap prices that are inconsistent with their match's other prices.

    Writes the ids to re-fetch to ``mispriced_ids``, one list per season.
    """
    findings = materialize(
        markets.count_price_inconsistencies(load_clean_matches(spark, input_dir))
    )
    ids = findings.select("season", "match_id").distinct()
    Outputs(spark, output_dir).id_lists("mispriced_ids", "season").replace(ids)
    return findings


def audit_competitions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Separate the competitions that share a league name, and check each one's schedule.

    Writes each match's competition to ``match_competitions``, the ids of matches whose pairing is
    repeated to ``repeated_pairing_ids`` (one list per season), and the returned ``competitions``.
    """
    outputs = Outputs(spark, output_dir)
    with temporary_steps(spark):
        matches = materialize(
            load_clean_matches(spark, input_dir, "match_id", *leagues.PAIRING_KEYS)
        )
        pairings = materialize(leagues.build_pairings(matches))
        match_competitions = outputs.save(
            "match_competitions", skew_join(matches, pairings, leagues.PAIRING_KEYS)
        )
        repeated_pairing_ids = match_competitions.filter("meetings > 1").select(
            "season", "match_id"
        )
        outputs.id_lists("repeated_pairing_ids", "season").replace(repeated_pairing_ids)
        return outputs.save("competitions", leagues.audit_schedules(pairings))


def detect_league_renames(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect renamed leagues by team overlap, and check them against the alias table."""
    matches = load_current_rows(spark, input_dir).filter(cleaning.is_valid())
    return leagues.league_renames(
        matches, read_table(spark, input_dir, "league_aliases")
    )


def error_review_queue(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each failed or suspect match with its competition, for manual review."""
    return quality.review_queue(
        logs.errors_per_match(load_errors(spark, input_dir)),
        crawl.review_list_lines(read_table(spark, input_dir, "id_lists")),
        extraction.latest_competitions(read_texts(spark, input_dir, "match_pages")),
    )


def purge_logged_failures(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop failed matches from the store and the error log if their removal was approved.

    Writes what remains to ``purged_matches`` and ``open_errors``, and returns the remaining rows
    with their open error counts. The inputs are not modified, so the job is idempotent.
    """
    outputs = Outputs(spark, output_dir)
    errors = materialize(load_errors(spark, input_dir))
    failed_matches = logs.errors_per_match(errors)
    removal_ids = load_approved_removals(spark, input_dir).join(
        failed_matches, "match_id", "semi"
    )
    remaining = outputs.season_table("purged_matches")
    open_errors = outputs.table("open_errors")
    replace_concurrently(
        {
            remaining: quality.remove_matches(
                read_table(spark, input_dir, "raw_matches"), removal_ids
            ),
            open_errors: quality.remove_matches(errors, removal_ids),
        }
    )
    return quality.with_open_errors(
        remaining.read(), logs.errors_per_match(open_errors.read())
    )


def purge_listed_matches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop manually listed matches from the store and review lists if their removal was approved.

    Writes what remains to ``purged_matches`` and ``review_lists``, and returns the removal status
    of each listed id. The inputs are not modified, so the job is idempotent.
    """
    outputs = Outputs(spark, output_dir)
    lines = crawl.review_list_lines(read_table(spark, input_dir, "id_lists"))
    review_ids = lines.groupBy("match_id").agg(count("*").alias("line_count"))
    approved_ids = load_approved_removals(spark, input_dir)
    review_ids = materialize(crawl.flag_matches(review_ids, removed=approved_ids))
    raw_matches = read_table(spark, input_dir, "raw_matches")
    removal_ids = review_ids.filter("removed")
    remaining_lines = quality.remove_matches(lines, removal_ids).select(
        "file_name", "line_text"
    )
    replace_concurrently(
        {
            outputs.season_table("purged_matches"): quality.remove_matches(
                raw_matches, removal_ids
            ),
            outputs.id_lists("review_lists", "file_name"): remaining_lines,
        }
    )
    return quality.removal_report(review_ids, raw_matches)


def reconcile_line_odds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile stored totals and handicap prices with the fetched pages to find incorrect data."""
    stored = markets.unpivot_markets(load_clean_matches(spark, input_dir, wide=True))
    extracted = extraction.extract_line_odds(
        load_latest_pages(spark, input_dir, "odds")
    )
    return markets.reconcile_prices(stored, markets.page_prices(extracted))
