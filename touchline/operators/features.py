"""Feature engineering: build the model training table from imputed matches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnull, lit, struct

from touchline.functions.lineups import FORMATION_GROUPS, formation_group
from touchline.operators import history
from touchline.operators.groups import latest, compute_group_sizes, skew_join
from touchline.operators.imputation import POSSESSION
from touchline.operators.ratings import PLAYERS
from touchline.operators.screening import split_by_bloom_filter
from touchline.operators.standings import league_rankings
from touchline.operators.teams import own, pivot_sides, to_team_matches
from touchline.schema import (
    FORMATION,
    HEADER_COLUMNS,
    RETAINED_STATS,
    LINEUP_SLOTS,
    PRICES,
    SIDES,
    SINGLE_PRICES,
    both_sides,
)
from touchline.scratch import materialize

# Post-match features per side: 45 values in ten columns. Array columns map to their element names.
SIDE_FEATURES: dict[str, tuple[str, ...]] = {
    "goals": (),
    "possession": (),
    "stats": RETAINED_STATS,
    "formation": (),
    "players": tuple(f"player_{slot}" for slot in range(LINEUP_SLOTS)),
    "players_last_5_avg": tuple(
        f"player_{slot}_last_5_avg" for slot in range(LINEUP_SLOTS)
    ),
    "totals": history.TOTALS,
    "avg_goals_last_5": (),
    "results_last_5": ("wins_last_5", "draws_last_5", "losses_last_5"),
    "ranking": (),
}
# Statistics averaged to measure a team's recent form.
FORM_STATS = ("goals", "possession", *RETAINED_STATS)

# Model table columns that describe the current match.
_MATCH_COLUMNS = (
    *("season", "kickoff", "league"),
    *both_sides("team"),
    *SINGLE_PRICES,
    *both_sides("goals_team"),
)


def rename_side_columns(matches: DataFrame) -> DataFrame:
    """Rename each side's goals, possession, formation and statistics to ``<feature>_team_N``."""
    templates = {"goals": "goals_{}", "possession": POSSESSION, "formation": FORMATION}
    renames = {
        template.format(side): f"{feature}_team_{side}"
        for feature, template in templates.items()
        for side in SIDES
    }
    stats = {
        f"stats_team_{side}": array(*(f"{name}_{side}" for name in RETAINED_STATS))
        for side in SIDES
    }
    return (
        matches.withColumns(stats)
        .drop(*both_sides(*RETAINED_STATS))
        .withColumnsRenamed(renames)
    )


def transform_matches(imputed: DataFrame, balanced: bool = False) -> DataFrame:
    """Compute ``SIDE_FEATURES`` for both sides of each match, including the current match."""
    team_stats = history.with_season_to_date_stats(
        to_team_matches(imputed, players=own(PLAYERS)), balanced
    ).withColumns(
        {name: array(*SIDE_FEATURES[name]) for name in ("totals", "results_last_5")}
    )
    derived_features = pivot_sides(
        team_stats.unionByName(league_rankings(imputed), allowMissingColumns=True),
        [
            "players_last_5_avg",
            "totals",
            "avg_goals_last_5",
            "results_last_5",
            "ranking",
        ],
    )
    # Force a sort-merge join: regardless of Spark's size estimate, the derived features have one
    # row per match and are already sorted by match_id.
    return (
        rename_side_columns(imputed)
        .join(derived_features.hint("merge"), "match_id")
        .select(
            *(name for name in HEADER_COLUMNS if not name.startswith("goals")),
            *PRICES,
            *(f"{feature}_team_{side}" for side in SIDES for feature in SIDE_FEATURES),
            "totals_cells",
        )
    )


def _with_previous_features(
    links: DataFrame, transformed: DataFrame, balanced: bool
) -> DataFrame:
    """Join the features of each ``previous_id_N`` match for the side given by ``<prefix>_side``."""
    side_structs = (
        struct(
            *(col(f"{feature}_team_{side}").alias(feature) for feature in SIDE_FEATURES)
        )
        for side in SIDES
    )
    features = transformed.select(
        col("match_id").alias("_played_id"),
        "kickoff",
        array(*side_structs).alias("_sides"),
    )
    # Both joins reuse this shuffle. Use a sort-merge join, since the table has one row per match
    # regardless of the file-based size estimate.
    features = latest(
        features.repartition("_played_id"), ["_played_id"], "kickoff"
    ).drop("kickoff")
    joined, features = links, features.hint("merge")
    for side in SIDES:
        # Fall back to match_id so that matches with no previous match don't cause null-key skew.
        join_key = {"_played_id": coalesce(f"previous_id_{side}", "match_id")}
        if balanced:
            joined = joined.withColumns(join_key).join(features, list(join_key), "left")
        else:
            sizes = compute_group_sizes(links.withColumns(join_key), list(join_key))
            joined = skew_join(
                joined.withColumns(join_key), features, list(join_key), sizes=sizes
            )
        joined = joined.withColumnRenamed("_sides", f"_sides_{side}")
    return joined.selectExpr(
        *links.drop(
            *(f"{prefix}_side" for prefix in history.PREVIOUS_PREFIXES)
        ).columns,
        *(
            f"_sides_{side}[{prefix}_side - 1].{feature} AS {prefix}_{feature}"
            for prefix, (side, _) in history.PREVIOUS_PREFIXES.items()
            for feature in SIDE_FEATURES
        ),
    )


def model_table(
    transformed: DataFrame, balanced: bool = False, fixtures: DataFrame | None = None
) -> DataFrame:
    """Return each match's 1X2 odds and score with the features of both teams' previous matches.

    ``fixtures`` have only header columns and odds, and are included with a null score. Previous
    matches are resolved from the headers alone, and their features are joined afterwards.
    """
    headers = transformed.select("match_id", *_MATCH_COLUMNS)
    is_fixture = None
    if fixtures is not None:
        headers = headers.unionByName(fixtures, allowMissingColumns=True)
        is_fixture = isnull("goals_team_1")
    links = history.with_previous_match(
        headers, {"side": "{}"}, _MATCH_COLUMNS, balanced, is_fixture
    )
    return _with_previous_features(
        links if balanced else materialize(links), transformed, balanced
    )


def flag_affected_by_season(transformed: DataFrame, season: str) -> DataFrame:
    """Return each match's ``previous_id_N`` columns and an ``is_touched`` flag.

    The flag is true if the match or either of its previous matches belongs to ``season``.
    """
    headers = transformed.select("match_id", "season", "kickoff", *both_sides("team"))
    links = history.with_previous_match(headers, {"season": "season"}, ["season"])
    is_affected = lit(season).isin(*map(col, ("season", "p1_season", "p2_season")))
    return links.select(
        "match_id", *both_sides("previous_id"), is_affected.alias("is_touched")
    )


def build_model_rows(transformed: DataFrame, links: DataFrame) -> DataFrame:
    """Build the ``model_table`` rows for a subset of the ``flag_affected_by_season`` output.

    Unrelated matches are filtered out first to avoid shuffling their features.
    """
    match_ids = explode(array("match_id", *both_sides("previous_id"))).alias("match_id")
    # Bloom filter false positives are harmless: they can't displace the true previous matches.
    candidates, _ = split_by_bloom_filter(
        transformed.drop("totals_cells"), links.select(match_ids), "match_id"
    )
    candidates = materialize(candidates)
    candidate_links = history.with_previous_match(
        candidates, {"side": "{}"}, _MATCH_COLUMNS
    )
    target_links = materialize(candidate_links.join(links, "match_id", "semi"))
    return _with_previous_features(target_links, candidates, balanced=False)


def with_formation_groups(model_df: DataFrame) -> DataFrame:
    """Add the four formation groups and their twelve one-hot ``indicators`` to a model table."""
    groups = {
        f"{prefix}_group": formation_group(col(f"{prefix}_formation"))
        for prefix in history.PREVIOUS_PREFIXES
    }
    indicators = (
        col(name).eqNullSafe(group).cast("int")
        for name in groups
        for group in FORMATION_GROUPS
    )
    return model_df.withColumns(groups).withColumn("indicators", array(*indicators))


def with_recent_averages(model_df: DataFrame, transformed: DataFrame) -> DataFrame:
    """Add both sides' ``previous_averages`` of the ``FORM_STATS`` to a model table."""
    templates = ["goals_team_{}", "possession_team_{}"]
    templates += [f"stats_team_{{}}[{i}]" for i in range(len(RETAINED_STATS))]
    averages = history.previous_averages(transformed, templates)
    avg_columns = [
        f"avg_previous_{window_size}" for window_size in history.FORM_LENGTHS
    ]
    return model_df.join(pivot_sides(averages, avg_columns).hint("merge"), "match_id")
