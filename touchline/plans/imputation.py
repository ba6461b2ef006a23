"""Missing-value imputation: individual steps and the full pipeline."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, explode, get, lit, sequence

from touchline.operators import cleaning, imputation, profiling, ratings
from touchline.operators.selection import union_by_name
from touchline.operators.tallies import NullCounter, get_observed_array
from touchline.operators.teams import own, explode_sides
from touchline.plans.inputs import load_clean_matches, load_lineups, load_team_matches
from touchline.schema import (
    FORMATION,
    RETAINED_STATS,
    LINEUP_SLOTS,
    PRICES,
    SIDES,
    both_sides,
)
from touchline.scratch import materialize, temporary_steps
from touchline.sources.store import Outputs, replace_concurrently
from touchline.sources.tables import read_table


def _load_and_impute(
    spark: SparkSession,
    input_dir: str,
    fill: Callable[[DataFrame, bool], DataFrame],
    columns: Sequence[str],
) -> DataFrame:
    team_columns = both_sides("team")
    matches, balanced = load_team_matches(
        spark, input_dir, "match_id", "season", *team_columns, *columns
    )
    return fill(matches, balanced).drop(*team_columns)


def fill_possession(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill missing ball possession with team means and normalize each match to sum to 100."""
    return _load_and_impute(
        spark, input_dir, imputation.fill_possession, both_sides("possession")
    )


def fill_match_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill missing statistics with the team's home or away median, and red cards with zero."""
    return _load_and_impute(
        spark, input_dir, imputation.fill_match_stats, both_sides(*RETAINED_STATS)
    )


def fill_formations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill missing formations with the team's most frequent home or away formation."""
    return _load_and_impute(
        spark, input_dir, imputation.fill_formations, both_sides(FORMATION)
    )


def derive_missing_odds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive missing double-chance odds from single-outcome odds, and vice versa."""
    return imputation.derive_missing_odds(
        load_clean_matches(spark, input_dir, "match_id", *PRICES)
    )


def fill_odds_team_mean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill odds that can't be derived with the home team's mean, or else the away team's."""

    def impute_odds(matches: DataFrame, balanced: bool) -> DataFrame:
        return imputation.fill_odds_team_mean(
            imputation.derive_missing_odds(matches), balanced
        )

    return _load_and_impute(spark, input_dir, impute_odds, PRICES).drop("derived_count")


def expand_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Expand each side's rating lines into eleven lineup slots based on its formation."""
    lineups, _ = load_lineups(spark, input_dir)
    sides = explode_sides(lineups).withColumn("players", own(ratings.PLAYERS))
    return sides.select(
        "match_id",
        "side",
        own(ratings.FOUND_COUNT).alias("found_count"),
        *(get("players", slot).alias(f"player_{slot}") for slot in range(LINEUP_SLOTS)),
    )


def fill_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill missing player ratings with the team mean, the mode by score or the season median.

    Returns one row per match, side and slot, with the imputation step used and the rating before
    and after adding noise.
    """
    slot = explode(sequence(lit(0), lit(LINEUP_SLOTS - 1)))
    lineups, balanced = load_lineups(spark, input_dir)
    player_slots = explode_sides(
        ratings.fill_ratings(lineups, balanced=balanced)
    ).withColumn("slot", slot)
    return player_slots.select(
        "match_id",
        "side",
        "slot",
        get(own(ratings.BASE_PLAYERS), "slot").alias("base_rating"),
        own(ratings.FILLED_BY).alias("filled_by"),
        get(own(ratings.PLAYERS), "slot").alias("rating"),
    )


def _imputed_fields(goalkeeper_template: str) -> dict[str, str]:
    """Map imputed fields to expressions. ``ratings_N`` is null if the goalkeeper has no rating."""
    columns = [*both_sides("possession", *RETAINED_STATS, FORMATION), *PRICES]
    return dict(zip(columns, columns)) | {
        f"ratings_{side}": goalkeeper_template.format(side) for side in SIDES
    }


def impute_matches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all imputation steps and return matches with imputed statistics, lineups and odds.

    Writes ``imputed_matches`` (including totals odds) and ``irregular_lineups`` (those that didn't
    yield eleven ratings). Three reports are built from observed metrics, with no extra scan:
    ``imputation_gaps`` (nulls per season before and after imputation), ``stored_gaps`` (same as
    ``null_counts``) and ``price_gaps`` (same as ``market_null_profile``).
    """
    outputs = Outputs(spark, output_dir)
    raw_matches = read_table(spark, input_dir, "raw_matches")
    observation = Observation()
    balanced = imputation.teams_are_balanced(
        raw_matches.observe(observation, collect_set("season").alias("seasons"))
    )
    seasons = get_observed_array(observation, "seasons")
    with temporary_steps(spark):
        stored_fields = dict(zip(profiling.STORED_VALUES, profiling.STORED_VALUES))
        stored_counter = NullCounter(
            cleaning.current_rows(raw_matches, wide=True), seasons, stored_fields
        )
        matches = cleaning.clean_rows(
            stored_counter.rows, read_table(spark, input_dir, "league_aliases")
        )
        clean_counter = NullCounter(matches, seasons, _imputed_fields("team_{}_line_0"))
        derived_counter = NullCounter(
            imputation.derive_missing_odds(clean_counter.rows), seasons, {}
        )
        imputed = imputation.impute_matches(
            materialize(derived_counter.rows), balanced=balanced
        )
        filled_counter = NullCounter(
            imputed, seasons, _imputed_fields(ratings.PLAYERS + "[0]")
        )
        imputed = (
            outputs.season_table("imputed_matches").replace(filled_counter.rows).read()
        )

        stage_null_counts = (
            counter.null_counts().withColumn("stage_name", lit(stage))
            for stage, counter in (("before", clean_counter), ("after", filled_counter))
        )
        stage_counters = {
            "clean": clean_counter,
            "derived": derived_counter,
            "filled": filled_counter,
        }
        price_null_profiles = (
            counter.price_profile(stage) for stage, counter in stage_counters.items()
        )
        replace_concurrently(
            {
                outputs.table("stored_gaps"): stored_counter.null_counts(),
                outputs.table("imputation_gaps"): union_by_name(stage_null_counts),
                outputs.table("price_gaps"): union_by_name(price_null_profiles),
                outputs.table("irregular_lineups"): ratings.irregular_lineups(imputed),
            }
        )
    return imputed.drop("totals_cells", *both_sides(ratings.FOUND_COUNT))
