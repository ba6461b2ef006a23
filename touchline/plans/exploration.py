"""Data profiling for the match store: counts, summary statistics and missing-value reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from touchline.functions.odds import is_offered
from touchline.functions.text import parse_kickoff
from touchline.operators import cleaning, imputation, profiling, ratings
from touchline.operators.selection import column_group, lookup_matches
from touchline.plans.inputs import (
    load_clean_matches,
    load_current_rows,
    load_lineups,
    load_previous_formations,
    load_team_matches,
)
from touchline.schema import (
    FORMATION,
    HEADER_COLUMNS,
    RETAINED_STATS,
    PRICES,
    SPARSE_STATS,
    both_sides,
)
from touchline.sources.tables import read_table


def league_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count matches per league, overall and per season, after resolving league aliases."""
    aliases = read_table(spark, input_dir, "league_aliases")
    return profiling.league_counts(
        cleaning.alias_leagues(load_current_rows(spark, input_dir), aliases)
    )


def outcome_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count all matches, home wins, draws and away wins."""
    return profiling.outcome_counts(load_current_rows(spark, input_dir))


def describe_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize every numeric match statistic, with exact quartiles."""
    matches = load_current_rows(spark, input_dir)
    stat_columns = column_group(
        matches, except_prefixes=["bet_", "row_id"], numeric_only=True
    )
    return profiling.describe_columns(matches, stat_columns)


def distinct_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the distinct raw league and formation values with their frequencies."""
    return profiling.distinct_values(
        load_current_rows(spark, input_dir), ["league", *both_sides(FORMATION)]
    )


def cardinalities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count distinct values in the model table's categorical columns to estimate encoding cost."""
    columns = ["league", *both_sides("team")]
    matches = load_previous_formations(spark, input_dir, *columns)
    return profiling.cardinalities(
        matches, [*columns, *column_group(matches, suffixes=["_formation"])]
    )


def null_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count nulls per season in the header, statistic and formation columns."""
    return profiling.null_counts(
        load_current_rows(spark, input_dir), profiling.STORED_VALUES
    )


def missing_ratings_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report leagues still missing player ratings after imputing from each team's own matches."""
    lineups, balanced = load_lineups(spark, input_dir)
    return profiling.missing_ratings_report(
        ratings.fill_ratings_by_outcome(lineups, balanced)
    )


def market_null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count missing odds per season before and after each imputation step."""
    matches, balanced = load_team_matches(spark, input_dir, *HEADER_COLUMNS, *PRICES)
    flagged_matches = (
        matches.withColumn("clean", profiling.price_gaps("clean"))
        .transform(imputation.derive_missing_odds)
        .withColumn("derived", profiling.price_gaps("derived"))
        .transform(imputation.fill_odds_team_mean, balanced)
        .withColumn("filled", profiling.price_gaps("filled"))
    )
    return profiling.market_null_profile(
        flagged_matches, ["clean", "derived", "filled"]
    )


def market_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count matches per season with too few handicap or totals odds to build bets."""
    return profiling.market_coverage(load_clean_matches(spark, input_dir))


def sort_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign row numbers to all stored matches, ordered by league and kickoff, for export."""
    matches = load_current_rows(spark, input_dir).select(
        "match_id", "league", parse_kickoff("match_date").alias("kickoff")
    )
    return profiling.number_matches(matches, ["league", "kickoff"])


def preview_league_lineups(
    spark: SparkSession, input_dir: str, league: str = "Crown League", count: int = 5
) -> DataFrame:
    """Return the home lineups of a league's first ``count`` matches."""
    matches = lookup_matches(load_clean_matches(spark, input_dir), league=league)
    preview_columns = ["kickoff", *column_group(matches, prefixes=["team_1"])]
    first_matches = profiling.first_matches(
        matches.select("match_id", *preview_columns), count
    )
    return first_matches.select("match_id", "sort_no", *preview_columns)


def approx_stat_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate quartiles per season for every statistic and odds column."""
    offered_odds = {name: when(is_offered(col(name)), col(name)) for name in PRICES}
    matches = load_current_rows(spark, input_dir).withColumns(offered_odds)
    return profiling.approx_quartiles(
        matches, [*both_sides("goals", *RETAINED_STATS, *SPARSE_STATS), *PRICES]
    )


def approx_cardinalities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct counts of matches, leagues, teams and formations in the raw data."""
    columns_by_entity = {
        "match": ["match_id"],
        "league": ["league"],
        "team": both_sides("team"),
        "formation": both_sides(FORMATION),
    }
    return profiling.approx_cardinalities(
        read_table(spark, input_dir, "raw_matches"), columns_by_entity
    )
