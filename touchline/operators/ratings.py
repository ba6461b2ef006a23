"""Player ratings by lineup slot, and the three steps that impute missing ratings.

A side has either all eleven ratings or none, and each step imputes whole sides, so ratings are
stored as one array column per side.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from touchline.functions.expressions import clip, collection_literal, seeded_hash
from touchline.functions.lineups import expand_lineup, is_formation
from touchline.operators.groups import lookup
from touchline.operators.statistics import (
    most_frequent,
    quantiles,
    value_counts,
    with_group_statistics,
)
from touchline.operators.teams import own, explode_sides
from touchline.schema import FORMATION, LINEUP_SLOTS, SIDES, both_sides, line_columns
from touchline.scratch import materialize

PLAYERS = "players_team_{}"
BASE_PLAYERS = "base_players_team_{}"
FILLED_BY = "filled_by_team_{}"
FOUND_COUNT = "found_count_team_{}"

RATING_RANGE = (0.0, 10.0)
# Maximum noise, in tenths, applied to ratings imputed from the score so they aren't identical.
NOISE_TENTHS = 3
NOISE_SEED = 42

_SCORE_KEYS = ["season", "goals_1", "goals_2"]


def expand_ratings(matches: DataFrame) -> DataFrame:
    """Replace the rating line columns with ``players_team_N`` and ``found_count_team_N``.

    If either formation is invalid, the page was not parsed correctly and both sides stay null.
    """
    formations = {side: col(FORMATION.format(side)) for side in SIDES}
    formations_valid = is_formation(formations[1]) & is_formation(formations[2])
    lineups, unpacked = {}, {}
    for side in SIDES:
        lines = [col(name) for name in line_columns(side)]
        lineups[f"_lineup_{side}"] = when(
            formations_valid, expand_lineup(formations[side], lines)
        )
        unpacked[PLAYERS.format(side)] = col(f"_lineup_{side}.players")
        unpacked[FOUND_COUNT.format(side)] = col(
            f"_lineup_{side}.found_count"
        ).try_cast("int")
    expanded = matches.withColumns(lineups).withColumns(unpacked)
    return expanded.drop(*lineups, *line_columns(1), *line_columns(2))


def irregular_lineups(matches: DataFrame) -> DataFrame:
    """Return the sides whose lineups were truncated or padded to eleven ratings."""
    sides = explode_sides(matches).select(
        "match_id", "season", "side", own(FOUND_COUNT).alias("found_count")
    )
    return sides.filter(col("found_count") != LINEUP_SLOTS)


def fill_ratings_by_outcome(matches: DataFrame, balanced: bool = False) -> DataFrame:
    """Impute missing ratings with the slot's mean for the same team, season, side and outcome."""
    slot_columns = [f"_slot_{slot}" for slot in range(LINEUP_SLOTS)]
    means = transform(array(*slot_columns), lambda mean: F.round(mean, 6))
    # Process the away side first: `fill_from_team` leaves the rows already partitioned for it.
    for side in reversed(SIDES):
        ratings = col(PLAYERS.format(side))
        has_mean = isnotnull(slot_columns[0])
        slot_ratings = {
            name: get(ratings, slot) for slot, name in enumerate(slot_columns)
        }
        keys = [f"team_{side}", "season", "winner"]
        fill_exprs = {
            PLAYERS.format(side): coalesce(ratings, when(has_mean, means)),
            FILLED_BY.format(side): when(ratings.isNotNull(), "given").when(
                has_mean, "team_mean"
            ),
        }
        if balanced and side == SIDES[0]:
            # Without this, Spark computes the means' input terms first and shuffles them too.
            matches = matches.repartition(*keys)
        matches = with_group_statistics(
            matches, keys, means=slot_ratings, balanced=balanced
        )
        matches = matches.withColumns(fill_exprs).drop(*slot_columns)
    return matches


def _slot_histograms(
    matches: DataFrame, keys: list[str], columns: list[str]
) -> DataFrame:
    lineups = matches.unpivot(keys, columns, "lineup", "players")
    slot_values = lineups.select(
        *keys, "lineup", posexplode("players").alias("slot", "value")
    )
    return value_counts(slot_values, [*keys, "lineup", "slot"])


def _as_lineups(
    slot_values: DataFrame, keys: list[str], columns: list[str]
) -> DataFrame:
    """Collect one ``value`` per lineup and slot into ``_fill_<column>`` arrays for each key."""
    sorted_slots = sort_array(collect_list(struct("slot", "lineup", "value")))

    def build_lineup(name: str) -> Column:
        values = F.filter(sorted_slots, lambda entry: entry["lineup"] == name)["value"]
        return when(size(values) > 0, values).alias(f"_fill_{name}")

    return slot_values.groupBy(*keys).agg(*map(build_lineup, columns))


def _clip_ratings(ratings: Column) -> Column:
    return transform(ratings, lambda rating: clip(rating, *RATING_RANGE))


def _clip_if_needed(name: str) -> Column:
    """Apply ``_clip_ratings``, skipping the per-element transform for arrays already in range."""
    low, high = RATING_RANGE
    is_in_range = (array_min(name) >= low) & (array_max(name) <= high)
    return when(is_in_range, col(name)).otherwise(_clip_ratings(col(name)))


def _with_noise(ratings: Column, side: int, seed: int) -> Column:
    def add_noise(rating: Column, slot: Column) -> Column:
        hash_value = seeded_hash(seed, "match_id", lit(str(side)), slot.cast("string"))
        return rating + (hash_value % (2 * NOISE_TENTHS + 1) - NOISE_TENTHS) / 10

    return transform(ratings, add_noise)


def fill_ratings_by_score(matches: DataFrame, seed: int = NOISE_SEED) -> DataFrame:
    """Impute missing ratings with the slot's mode for the same season and score, plus noise.

    All ratings are clipped to ``RATING_RANGE``. ``base_players_team_N`` holds them without noise.
    """
    columns = both_sides(PLAYERS)
    modes = most_frequent(
        _slot_histograms(matches, _SCORE_KEYS, columns),
        [*_SCORE_KEYS, "lineup", "slot"],
    )
    fill_exprs = {}
    for side, name in zip(SIDES, columns):
        ratings = _clip_if_needed(name)
        mode_ratings = _clip_ratings(col(f"_fill_{name}"))
        fill_exprs[BASE_PLAYERS.format(side)] = coalesce(ratings, mode_ratings)
        fill_exprs[name] = coalesce(
            ratings, _clip_ratings(_with_noise(mode_ratings, side, seed))
        )
        fill_exprs[FILLED_BY.format(side)] = coalesce(
            FILLED_BY.format(side), when(mode_ratings.isNotNull(), "score_mode")
        )
    with_modes = lookup(matches, _as_lineups(modes, _SCORE_KEYS, columns), _SCORE_KEYS)
    return with_modes.withColumns(fill_exprs).drop(
        *(f"_fill_{name}" for name in columns)
    )


def fill_ratings_median(matches: DataFrame) -> DataFrame:
    """Impute remaining lineups with each slot's season median, falling back to eleven nulls."""
    columns = [
        name for name in both_sides(PLAYERS, BASE_PLAYERS) if name in matches.columns
    ]
    histograms = materialize(_slot_histograms(matches, ["season"], columns))
    medians = quantiles(histograms, ["season", "lineup", "slot"], {"value": 0.5})
    null_ratings = collection_literal([None] * LINEUP_SLOTS, "array<double>")
    fill_exprs = {
        name: coalesce(name, f"_fill_{name}", null_ratings) for name in columns
    }
    for side in SIDES:
        fill_method = when(isnull(f"_fill_{PLAYERS.format(side)}"), "none").otherwise(
            "median"
        )
        fill_exprs[FILLED_BY.format(side)] = coalesce(
            FILLED_BY.format(side), fill_method
        )
    with_medians = lookup(
        matches, _as_lineups(medians, ["season"], columns), ["season"]
    )
    return with_medians.withColumns(fill_exprs).drop(
        *(f"_fill_{name}" for name in columns)
    )


def fill_ratings(
    matches: DataFrame,
    seed: int = NOISE_SEED,
    balanced: bool = False,
    keep_base: bool = True,
) -> DataFrame:
    """Chain the three imputation steps, recording the step used in ``filled_by_team_N``.

    If ``keep_base`` is false, the noise-free ratings are dropped, halving the last step's work.
    """
    by_outcome = materialize(fill_ratings_by_outcome(matches, balanced))
    by_score = fill_ratings_by_score(by_outcome, seed)
    return fill_ratings_median(
        by_score if keep_base else by_score.drop(*both_sides(BASE_PLAYERS))
    )
