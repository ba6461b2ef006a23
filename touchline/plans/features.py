"""Feature engineering: team form, league positions and the model table built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from touchline.operators import features, history, imputation, ratings, standings
from touchline.operators.teams import own, pivot_sides, to_team_matches
from touchline.plans.inputs import (
    load_clean_matches,
    load_lineups,
    load_previous_formations,
    load_team_matches,
    get_output_tables,
)
from touchline.schema import FORMATION, HEADER_COLUMNS, RETAINED_STATS, both_sides
from touchline.scratch import materialize, temporary_steps
from touchline.sources.store import Outputs, Table

_SIDE_COLUMNS = ("match_id", "side", "team")


def rolling_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average each lineup slot's base rating (without noise) over a team's last five matches."""
    lineups, balanced = load_lineups(spark, input_dir)
    imputed = ratings.fill_ratings(lineups, balanced=balanced)
    team_matches = to_team_matches(imputed, players=own(ratings.BASE_PLAYERS))
    rolling_averages = history.rolling_ratings(team_matches, balanced=balanced)
    slots = enumerate(features.SIDE_FEATURES["players_last_5_avg"])
    return rolling_averages.select(
        *_SIDE_COLUMNS,
        *(get("players_last_5_avg", slot).alias(name) for slot, name in slots),
    )


def cumulative_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each team's cumulative goals, wins, draws, losses and points per league season."""
    matches, balanced = load_team_matches(spark, input_dir, *HEADER_COLUMNS)
    totals = history.cumulative_totals(to_team_matches(matches), balanced)
    return totals.select(*_SIDE_COLUMNS, *history.TOTALS)


def rolling_form(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each team's mean goals, wins, draws and losses over its last 1, 3 and 5 matches."""
    matches, balanced = load_team_matches(spark, input_dir, *HEADER_COLUMNS)
    team_matches = to_team_matches(matches)
    form = history.rolling_form(team_matches, history.FORM_LENGTHS, balanced)
    return form.select(*_SIDE_COLUMNS, *form.drop(*team_matches.columns).columns)


def round_blocks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group consecutive same-round matches per league season to separate postponed matches."""
    matches = load_clean_matches(
        spark, input_dir, "match_id", "season", "league", "turn", "kickoff"
    )
    return standings.with_round_blocks(materialize(matches)).drop("kickoff")


def league_rankings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute both teams' league positions at the end of each match's round block."""
    rankings = standings.league_rankings(
        materialize(load_clean_matches(spark, input_dir, *HEADER_COLUMNS))
    )
    return pivot_sides(rankings, ["ranking"], shared=["season", "league", "block_no"])


def previous_match_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add lag features from each team's previous match, for the team and its opponent."""
    column_templates = {
        "goals": "goals_{}",
        "possession": "possession_{}",
        "formation": FORMATION,
    }
    columns = [*HEADER_COLUMNS, *both_sides("possession", FORMATION)]
    matches, balanced = load_team_matches(spark, input_dir, *columns)
    return history.with_previous_match(matches, column_templates, balanced=balanced)


def previous_stat_averages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute both teams' mean goals and statistics over their previous 1, 3 and 5 matches."""
    columns = [*HEADER_COLUMNS, *both_sides("possession", *RETAINED_STATS)]
    matches, balanced = load_team_matches(spark, input_dir, *columns)
    imputed = (
        imputation.fill_from_team(
            matches, [imputation.POSSESSION], imputation.MEDIAN_STATS, (), balanced
        )
        .transform(imputation.normalize_possession)
        .transform(imputation.zero_missing_stats)
    )
    column_templates = [name + "_{}" for name in features.FORM_STATS]
    return history.previous_averages(imputed, column_templates, balanced=balanced)


def formation_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode the model table's four formations as offensive, defensive and balanced indicators."""
    encoded = features.with_formation_groups(load_previous_formations(spark, input_dir))
    group_columns = (f"{prefix}_group" for prefix in history.PREVIOUS_PREFIXES)
    return encoded.select("match_id", *group_columns, "indicators")


def final_standings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each league's final standings, with each team's position in the previous season."""
    return standings.final_standings(load_clean_matches(spark, input_dir))


def _write_transformed_matches(
    spark: SparkSession, input_dir: str, table: Table
) -> bool:
    """Write the transformed matches and return whether they are balanced (not skewed) by team."""
    with temporary_steps(spark):
        matches, balanced = load_team_matches(spark, input_dir)
        imputed = imputation.impute_matches(matches, balanced=balanced)
        table.replace(features.transform_matches(imputed, balanced))
    return balanced


def transform_seasons(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and impute the matches, then compute 45 post-match features per side.

    Writes ``transformed_seasons``, partitioned by season and including totals odds.
    """
    table, _ = get_output_tables(Outputs(spark, output_dir))
    _write_transformed_matches(spark, input_dir, table)
    return table.read().drop("totals_cells")


def build_model_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine each match's odds and score with both teams' features from their previous matches.

    Reads ``transformed_seasons``, building it if missing, and writes ``model_table``. An existing
    model table is reused unless ``transformed_seasons`` has been rewritten since it was built.
    """
    seasons_table, model_table = get_output_tables(Outputs(spark, output_dir))
    has_seasons = seasons_table.exists()
    if (
        not model_table.exists()
        or has_seasons
        and model_table.source() != seasons_table.revision()
    ):
        balanced = (
            False
            if has_seasons
            else _write_transformed_matches(spark, input_dir, seasons_table)
        )
        features_df = features.model_table(seasons_table.read(), balanced)
        model_table.replace(features_df.drop(*both_sides("previous_id"))).stamp(
            seasons_table.revision()
        )
    return model_table.read()
