"""Impute missing values in cleaned matches. Each season is imputed from its own matches only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    explode,
    expr,
    lit,
    try_divide,
    try_subtract,
)

from touchline.functions import odds
from touchline.operators import ratings
from touchline.operators.groups import compute_group_sizes
from touchline.operators.profiling import with_market_counts
from touchline.operators.statistics import with_group_statistics
from touchline.schema import (
    FORMATION,
    HEADER_COLUMNS,
    RETAINED_STATS,
    PRICES,
    SIDES,
    SPARSE_STATS,
    both_sides,
)

POSSESSION = "possession_{}"
# A null red card count means zero, so red cards are excluded from median imputation.
MEDIAN_STATS = tuple(name + "_{}" for name in RETAINED_STATS if name != "red_cards")

_TOTALS_CELL = r"\Abet_(?:above|below)_"


def teams_are_balanced(matches: DataFrame) -> bool:
    """Return True if no team is a hot key, so groupings that include team can skip the skew check.

    The result also holds for any subset of the rows, so it can be computed on the raw data.
    """
    appearances = matches.select(explode(array("team_1", "team_2")).alias("team"))
    return compute_group_sizes(appearances.dropna(), ["team"]).balanced


def fill_from_team(
    matches: DataFrame,
    means: Sequence[str] = (),
    medians: Sequence[str] = (),
    modes: Sequence[str] = (),
    balanced: bool | None = None,
) -> DataFrame:
    """Fill nulls from the home team's home matches, and then from the away team's away matches.

    A per-side template such as ``fouls_{}`` is filled on its own side. A match-level column, such
    as odds, goes through both steps, and the second includes the values imputed by the first. This
    takes two shuffles regardless of the number of columns. Pass the result of
    ``teams_are_balanced`` as ``balanced`` if it is already known.
    """
    balanced = teams_are_balanced(matches) if balanced is None else balanced
    for side in SIDES:
        stat_inputs = [
            {
                f"_usual_{template.format(side)}": col(template.format(side))
                for template in templates
            }
            for templates in (means, medians, modes)
        ]
        columns = [template.format(side) for template in (*means, *medians, *modes)]
        # Put team first: Spark sorts by a prefix of the first key and only compares rows on a tie.
        keys = [f"team_{side}", "season"]
        # Repartition up front, or Spark computes the means' intermediate terms and shuffles them too.
        partitioned = matches.repartition(*keys) if balanced else matches
        matches = (
            with_group_statistics(partitioned, keys, *stat_inputs, balanced)
            .withColumns({name: coalesce(name, f"_usual_{name}") for name in columns})
            .drop(*(f"_usual_{name}" for name in columns))
        )
    return matches


def normalize_possession(matches: DataFrame) -> DataFrame:
    """Normalize possession to integer percentages that sum to 100, defaulting to 50 each."""
    home = expr("coalesce(possession_1, 100 - possession_2)")
    away = expr("coalesce(possession_2, 100 - possession_1)")
    # Round to nine decimals first so that floating-point error can't affect half-even rounding.
    home_share = bround(F.round(try_divide(home * 100, home + away), 9)).try_cast("int")
    scaled = matches.withColumn("possession_1", coalesce(home_share, lit(50)))
    return scaled.withColumn("possession_2", try_subtract(lit(100), "possession_1"))


def zero_missing_stats(matches: DataFrame) -> DataFrame:
    return matches.fillna(0.0, both_sides(*RETAINED_STATS))


def fill_possession(matches: DataFrame, balanced: bool | None = None) -> DataFrame:
    """Impute possession with the team's home or away mean, then normalize each match to 100."""
    return normalize_possession(
        fill_from_team(matches, means=[POSSESSION], balanced=balanced)
    )


def fill_match_stats(matches: DataFrame, balanced: bool | None = None) -> DataFrame:
    """Impute statistics with the team's home or away median, falling back to 0."""
    return zero_missing_stats(
        fill_from_team(matches, medians=MEDIAN_STATS, balanced=balanced)
    )


def fill_formations(matches: DataFrame, balanced: bool | None = None) -> DataFrame:
    """Impute formations with the team's most frequent home or away formation."""
    return fill_from_team(matches, modes=[FORMATION], balanced=balanced)


def fill_odds_team_mean(matches: DataFrame, balanced: bool | None = None) -> DataFrame:
    """Impute odds with the home team's mean odds, falling back to the away team's."""
    return fill_from_team(matches, means=PRICES, balanced=balanced)


def derive_missing_odds(matches: DataFrame) -> DataFrame:
    """Derive missing double-chance odds from the 1X2 odds, and then vice versa.

    Adds ``derived_count``, the number of odds that were filled.
    """
    home, draw, away, home_or_draw, home_or_away, draw_or_away = map(col, PRICES)
    non_null_count = expr(" + ".join(f"int({name} IS NOT NULL)" for name in PRICES))
    double_chance_odds = {
        "bet_1x": odds.pair_price(home, draw),
        "bet_12": odds.pair_price(home, away),
        "bet_x2": odds.pair_price(draw, away),
    }
    single_odds = {
        "bet_1": odds.single_price(home_or_draw, home_or_away, draw_or_away),
        "bet_x": odds.single_price(home_or_draw, draw_or_away, home_or_away),
        "bet_2": odds.single_price(home_or_away, draw_or_away, home_or_draw),
    }
    matches = matches.withColumn("_known_before", non_null_count)
    for derived_odds in (double_chance_odds, single_odds):
        matches = matches.withColumns(
            {name: coalesce(name, fallback) for name, fallback in derived_odds.items()}
        )
    return matches.withColumn(
        "derived_count", non_null_count - col("_known_before")
    ).drop("_known_before")


def impute_matches(
    matches: DataFrame, seed: int = ratings.NOISE_SEED, balanced: bool | None = None
) -> DataFrame:
    """Apply all imputation steps and keep only the columns complete enough for downstream use.

    Sparse statistics, raw rating lines and handicap odds are dropped. Over/under odds are kept
    in ``totals_cells`` without imputation.
    """
    balanced = teams_are_balanced(matches) if balanced is None else balanced
    totals_cells = F.filter(
        "market_cells",
        lambda cell: cell["cell_name"].rlike(_TOTALS_CELL)
        & odds.is_offered(cell["odds"]),
    )
    imputed = (
        with_market_counts(matches)
        .withColumn("totals_cells", totals_cells)
        .drop("market_cells", *both_sides(*SPARSE_STATS))
        .transform(derive_missing_odds)
        .transform(
            fill_from_team, [POSSESSION, *PRICES], MEDIAN_STATS, [FORMATION], balanced
        )
        .transform(normalize_possession)
        .transform(zero_missing_stats)
        .transform(ratings.expand_ratings)
        .transform(ratings.fill_ratings, seed, balanced, keep_base=False)
    )
    return imputed.select(
        *HEADER_COLUMNS,
        *both_sides(POSSESSION, *RETAINED_STATS, FORMATION, ratings.PLAYERS),
        *PRICES,
        "handicap_count",
        "above_count",
        *both_sides(ratings.FOUND_COUNT),
        "totals_cells",
    )
