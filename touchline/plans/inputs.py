"""Input loaders shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from touchline import site
from touchline.operators import (
    cleaning,
    crawl,
    extraction,
    history,
    imputation,
    logs,
    quality,
    ratings,
)
from touchline.schema import FORMATION, HEADER_COLUMNS, both_sides, line_columns
from touchline.scratch import materialize
from touchline.sources.store import Outputs, Table
from touchline.sources.tables import read_table, read_texts


def load_current_rows(
    spark: SparkSession, input_dir: str, wide: bool = False
) -> DataFrame:
    """Load the latest raw row for each match, without cleaning it."""
    return cleaning.current_rows(read_table(spark, input_dir, "raw_matches"), wide)


def load_clean_matches(
    spark: SparkSession, input_dir: str, *columns: str, wide: bool = False
) -> DataFrame:
    """Load the validated matches, selecting only ``columns`` if any are given."""
    raw_matches = read_table(spark, input_dir, "raw_matches")
    aliases = read_table(spark, input_dir, "league_aliases")
    matches = cleaning.clean_matches(raw_matches, aliases, wide)
    return matches.select(*columns) if columns else matches


def load_latest_pages(
    spark: SparkSession, input_dir: str, *parts: str, bookmaker: str = site.BOOKMAKER
) -> DataFrame:
    """Load the requested ``parts`` of the latest fetched page for each match and tab."""
    return extraction.read_latest_pages(
        read_texts(spark, input_dir, "match_pages"), parts, bookmaker
    )


def load_errors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the errors from the scraper logs."""
    return logs.parse_error_log(read_texts(spark, input_dir, "scrape_logs"))


def load_approved_removals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the match ids approved for removal."""
    return quality.approved_removals(read_table(spark, input_dir, "removal_decisions"))


def load_ids_to_remove(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the ids approved for removal that also appear in the error log or a review list."""
    review_ids = crawl.review_list_lines(
        read_table(spark, input_dir, "id_lists")
    ).select("match_id")
    candidate_ids = review_ids.union(
        load_errors(spark, input_dir).select("match_id")
    ).distinct()
    return load_approved_removals(spark, input_dir).join(candidate_ids, "match_id")


def load_team_matches(
    spark: SparkSession, input_dir: str, *columns: str
) -> tuple[DataFrame, bool]:
    """Return ``columns`` of the validated matches, and whether they are free of skew by team.

    Skew is measured on the raw team columns. If a team is a hot key, the matches are materialized
    because they will be read again. Either way, the deduplication shuffle runs only once.
    """
    matches = load_clean_matches(spark, input_dir, *columns, wide=not columns)
    balanced = imputation.teams_are_balanced(
        read_table(spark, input_dir, "raw_matches")
    )
    return matches if balanced else materialize(matches), balanced


def load_lineups(spark: SparkSession, input_dir: str) -> tuple[DataFrame, bool]:
    """Like ``load_team_matches``, but load the headers and per-slot ratings (not yet imputed)."""
    columns = [
        *HEADER_COLUMNS,
        *both_sides(FORMATION),
        *line_columns(1),
        *line_columns(2),
    ]
    matches, balanced = load_team_matches(spark, input_dir, *columns)
    return (
        ratings.expand_ratings(imputation.fill_formations(matches, balanced)),
        balanced,
    )


def load_previous_formations(
    spark: SparkSession, input_dir: str, *keep_columns: str
) -> DataFrame:
    """Load the model table's four formations and ``keep_columns``, without building the rest."""
    matches, balanced = load_team_matches(
        spark, input_dir, *HEADER_COLUMNS, *both_sides(FORMATION)
    )
    imputed = imputation.fill_formations(matches, balanced)
    return history.with_previous_match(
        imputed, {"formation": FORMATION}, keep_columns, balanced
    )


def get_output_tables(outputs: Outputs) -> tuple[Table, Table]:
    """Return the ``transformed_seasons`` and ``model_table`` tables of an output directory."""
    return outputs.season_table("transformed_seasons"), outputs.season_table(
        "model_table"
    )
