"""Refresh jobs that propagate newly collected data to the match store and derived tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from touchline import site
from touchline.concurrency import run_concurrently
from touchline.operators import (
    cleaning,
    crawl,
    features,
    imputation,
    match_store,
    page_repair,
    quality,
)
from touchline.operators.history import PREVIOUS_PREFIXES
from touchline.operators.screening import split_by_bloom_filter
from touchline.operators.selection import list_seasons
from touchline.plans.collection import import_season_files, ingest_match_pages
from touchline.plans.features import build_model_table
from touchline.plans.inputs import (
    load_current_rows,
    load_ids_to_remove,
    get_output_tables,
)
from touchline.schema import PRICES, both_sides
from touchline.scratch import materialize, temporary_steps
from touchline.sources.store import Outputs, Table, replace_concurrently
from touchline.sources.tables import read_table, read_texts

# Columns that a re-fetch can change in the transformed table and the model table, respectively.
_CURRENT_MATCH_COLUMNS = (*both_sides("possession_team"), *PRICES)
_PREVIOUS_MATCH_COLUMNS = tuple(f"{prefix}_possession" for prefix in PREVIOUS_PREFIXES)


def refresh_match_store(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    bookmaker: str = site.BOOKMAKER,
) -> DataFrame:
    """Merge pages and season files into the store, then apply re-fetches and approved removals.

    Writes the result to ``raw_matches`` along with a copy of ``league_aliases``, so the output
    directory can be used as input to any analysis job. Returns the total, repaired and valid match
    counts per season and origin.
    """
    outputs = Outputs(spark, output_dir)
    ingested, _ = run_concurrently(
        spark,
        [
            lambda: ingest_match_pages(spark, input_dir, outputs.path, bookmaker),
            lambda: import_season_files(spark, input_dir, outputs.path),
        ],
    )
    with temporary_steps(spark):
        combined = match_store.combine_sources(
            load_current_rows(spark, input_dir, wide=True),
            match_store.as_raw_matches(
                ingested, outputs.table("ingested_line_odds").read()
            ),
            outputs.table("imported_matches").read(),
        )
        updates = quality.get_latest_fetched_values(
            read_table(spark, input_dir, "refetched_rows")
        )
        # A re-fetch is a partial record, so skip it until some source provides the full match.
        repaired = quality.upsert_matches(combined, updates).filter(
            "origin IS NOT NULL"
        )
        retained = quality.remove_matches(
            repaired, load_ids_to_remove(spark, input_dir)
        )

        outputs.table("league_aliases").replace(
            read_table(spark, input_dir, "league_aliases")
        )
        store = outputs.season_table("raw_matches").replace(retained).read()
    return store.groupBy("season", "origin").agg(
        count("*").alias("match_count"),
        count_if(col("change_kind") == "updated").alias("repaired_count"),
        count_if(cleaning.is_valid()).alias("valid_count"),
    )


def repair_gaps_from_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    bookmaker: str = site.BOOKMAKER,
) -> DataFrame:
    """Backfill incomplete stored matches from the pages relevant to their failed validation rules.

    Writes the repaired store to ``raw_matches`` and the pages still required to ``gap_fetches``.
    Writes and returns ``gap_repairs``, with one row per match and failed rule: the page that was
    read, what was backfilled, and whether the rule now passes.
    """
    outputs = Outputs(spark, output_dir)
    store = outputs.season_table("raw_matches")
    repairs_table = outputs.table("gap_repairs")
    with temporary_steps(spark):
        current = materialize(load_current_rows(spark, input_dir))
        fetched_pages = read_texts(spark, input_dir, "match_pages")
        needed_tabs = materialize(page_repair.needed_tabs(current))
        pages = materialize(
            page_repair.read_needed_pages(fetched_pages, needed_tabs, bookmaker)
        )
        repaired = materialize(page_repair.fill_nulls_from_pages(current, pages))
        replace_concurrently(
            {
                store: repaired.select(current.columns),
                repairs_table: page_repair.repair_outcomes(repaired),
                outputs.table("gap_fetches"): crawl.with_tab_urls(
                    page_repair.needed_tabs(repaired)
                ),
            }
        )
    return repairs_table.read()


def _load_repaired_season(
    spark: SparkSession, input_dir: str, season: str
) -> DataFrame:
    """Load one season's cleaned matches, applying re-fetches as updates only (no inserts)."""
    current = cleaning.get_latest_rows_for_season(
        read_table(spark, input_dir, "raw_matches"), season
    )
    refetched = read_table(spark, input_dir, "refetched_rows", missing_ok=True)
    store = quality.with_refetch_columns(current)
    updates = quality.get_latest_fetched_values(refetched)
    repaired = quality.upsert_matches(store, updates).filter("row_id IS NOT NULL")
    return cleaning.clean_rows(repaired, read_table(spark, input_dir, "league_aliases"))


def _read_refreshable_values(transformed: Table, model: Table) -> DataFrame:
    match_values = transformed.read().select(
        "match_id", "season", *_CURRENT_MATCH_COLUMNS
    )
    return match_values.join(
        model.read().select("match_id", *_PREVIOUS_MATCH_COLUMNS), "match_id"
    )


def _any_changed(names: tuple[str, ...]) -> Column:
    conditions = (
        f"coalesce(abs(double({name}) - before.{name}) > 1e-6, NOT {name} <=> before.{name})"
        for name in names
    )
    return expr(" OR ".join(conditions))


def refresh_season(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    season: str = "2021-2022",
) -> DataFrame:
    """Incrementally apply one season's re-fetched values to the season tables and the model table.

    Only that season is cleaned, imputed and transformed again, and only its partition of
    ``transformed_seasons`` is overwritten. In ``model_table``, the season's rows and those of
    matches that follow one of its matches are rebuilt; partitions with no such rows are untouched.
    Both tables are built first if they are missing or out of sync, so an interrupted refresh is
    safe to rerun. Writes and returns ``refreshed_values``, which has change flags for every match.
    """
    outputs = Outputs(spark, output_dir)
    model_df = build_model_table(spark, input_dir, outputs.path)
    transformed, model = get_output_tables(outputs)
    with temporary_steps(spark):
        dfs = (
            _load_repaired_season(spark, input_dir, season),
            _read_refreshable_values(transformed, model).selectExpr(
                "match_id", "struct(*) AS before"
            ),
            features.flag_affected_by_season(transformed.read(), season).filter(
                "is_touched"
            ),
        )
        matches, before, affected_before = run_concurrently(
            spark, (partial(materialize, df) for df in dfs)
        )
        balanced = imputation.teams_are_balanced(matches)
        imputed = imputation.impute_matches(matches, balanced=balanced)
        transformed.replace_partitions(features.transform_matches(imputed, balanced))

        affected_flags = features.flag_affected_by_season(transformed.read(), season)
        flagged = crawl.flag_matches(affected_flags, was_touched=affected_before)
        stale = materialize(flagged.filter("is_touched OR was_touched"))
        rebuilt = materialize(
            features.build_model_rows(transformed.read(), stale).select(
                model_df.columns
            )
        )
        other_season_rows = model_df.filter(
            col("season").isin(set(list_seasons(rebuilt)) - {season})
        )
        candidates, unchanged = split_by_bloom_filter(
            other_season_rows, rebuilt, "match_id"
        )
        retained = unchanged.unionByName(candidates.join(rebuilt, "match_id", "anti"))
        model.replace_partitions(rebuilt.unionByName(retained))
        model.stamp(transformed.revision())

        change_flags = {
            "own_changed": _any_changed(_CURRENT_MATCH_COLUMNS),
            "previous_changed": _any_changed(_PREVIOUS_MATCH_COLUMNS),
        }
        comparison = _read_refreshable_values(transformed, model).join(
            before, "match_id", "left"
        )
        return outputs.save(
            "refreshed_values", comparison.withColumns(change_flags).drop("before")
        )
