"""Team history features: running totals, recent form and the previous match.

Totals and form reset each season and include the current match. They only become pre-match
features through ``with_previous_match``. If no team is a hot key, pass ``balanced`` to skip the
skew detection pass.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    get,
    isnotnull,
    lag,
    lit,
    struct,
    when,
)

from touchline.functions.outcomes import league_points
from touchline.operators.ordered import OrderedGroups
from touchline.operators.teams import (
    MATCH_ORDER,
    opponents,
    own,
    pivot_sides,
    result_indicators,
    explode_sides,
)
from touchline.schema import LINEUP_SLOTS, SIDES

RECENT_MATCHES = 5
FORM_LENGTHS = (1, 3, 5)
TOTALS = tuple(
    f"total_{name}"
    for name in ("goals_scored", "goals_conceded", "wins", "draws", "losses", "points")
)
# Maps each prefix to the side whose previous match it describes, and the perspective on that match.
PREVIOUS_PREFIXES = {
    "p1": (1, "own"),
    "p2": (2, "own"),
    "p3": (1, "opponent"),
    "p4": (2, "opponent"),
}

_TEAM_KEYS = ("team", "season")
_TEAM_LEAGUE_KEYS = (*_TEAM_KEYS, "league")


def _with_totals(team_seasons: OrderedGroups) -> DataFrame:
    metrics = {
        "goals_scored": col("scored"),
        "goals_conceded": col("conceded"),
        **result_indicators(),
    }
    totals = team_seasons.running(
        {f"total_{name}": value for name, value in metrics.items()}
    ).rows
    points = league_points(col("total_wins"), col("total_draws"))
    return totals.withColumn("total_points", points)


def _with_mean_ratings(team_seasons: OrderedGroups, window_size: int) -> OrderedGroups:
    def build_rating_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - window_size, 0)
        slot_averages = (
            avg(get("players", slot)).over(frame) for slot in range(LINEUP_SLOTS)
        )
        return {f"players_last_{window_size}_avg": array(*slot_averages)}

    return team_seasons.trailing(window_size - 1, build_rating_columns)


def _with_form(
    team_seasons: OrderedGroups, window_sizes: Sequence[int]
) -> OrderedGroups:
    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        columns = {}
        for window_size in window_sizes:
            frame = window.rowsBetween(1 - window_size, 0)
            columns[f"avg_goals_last_{window_size}"] = avg("scored").over(frame)
            for name, indicator in result_indicators().items():
                columns[f"{name}_last_{window_size}"] = F.sum(indicator).over(frame)
        return columns

    return team_seasons.trailing(max(window_sizes) - 1, build_form_columns)


def cumulative_totals(team_matches: DataFrame, balanced: bool = False) -> DataFrame:
    """Add running ``TOTALS`` per team, season and league to ``to_team_matches`` rows."""
    return _with_totals(
        OrderedGroups.of(team_matches, _TEAM_LEAGUE_KEYS, MATCH_ORDER, balanced)
    )


def rolling_ratings(
    team_matches: DataFrame, window_size: int = RECENT_MATCHES, balanced: bool = False
) -> DataFrame:
    """Add the rolling mean of each ``players`` slot over a team's recent matches in the league."""
    team_seasons = OrderedGroups.of(
        team_matches, _TEAM_LEAGUE_KEYS, MATCH_ORDER, balanced
    )
    return _with_mean_ratings(team_seasons, window_size).rows


def rolling_form(
    team_matches: DataFrame,
    window_sizes: Sequence[int] = (RECENT_MATCHES,),
    balanced: bool = False,
) -> DataFrame:
    """Add a team's rolling mean goals and win, draw and loss counts, across all leagues."""
    return _with_form(
        OrderedGroups.of(team_matches, _TEAM_KEYS, MATCH_ORDER, balanced), window_sizes
    ).rows


def with_season_to_date_stats(
    team_matches: DataFrame, balanced: bool = False
) -> DataFrame:
    """Add the ``rolling_form``, ``rolling_ratings`` and ``cumulative_totals`` columns together.

    Form has the coarser partitioning, so it is computed first and the other two reuse its shuffle.
    """
    form = _with_form(
        OrderedGroups.of(team_matches, _TEAM_KEYS, MATCH_ORDER, balanced),
        [RECENT_MATCHES],
    )
    by_league = form.subdivide(form.rows, "league", MATCH_ORDER)
    return _with_totals(_with_mean_ratings(by_league, RECENT_MATCHES))


def previous_averages(
    matches: DataFrame,
    templates: Sequence[str],
    window_sizes: Sequence[int] = FORM_LENGTHS,
    balanced: bool = False,
) -> DataFrame:
    """Return, per match and side, the team's rolling means over its matches before kick-off.

    ``avg_previous_<window_size>`` holds one mean per template, across leagues and seasons, and is
    null if ``history_count`` is 0. Means are first computed over the preceding rows. If several of
    a team's matches share a kick-off time, only the first one's window excludes all of them, so its
    means are forward-filled to the rest.
    """
    values = array(*(own(template).cast("double") for template in templates)).alias(
        "own"
    )
    team_matches = explode_sides(matches).select(
        *MATCH_ORDER, "side", own("team_{}").alias("team"), values
    )

    def build_mean_columns(window: WindowSpec) -> dict[str, Column]:
        def build_mean_array(window_size: int) -> Column:
            frame = window.rowsBetween(-window_size, -1)
            averages = (avg(get("own", i)).over(frame) for i in range(len(templates)))
            return array(*averages).alias(f"avg_previous_{window_size}")

        is_new_kickoff = lag("kickoff").over(window) < col("kickoff")
        return {
            "means": when(is_new_kickoff, struct(*map(build_mean_array, window_sizes)))
        }

    timelines = OrderedGroups.of(team_matches, ["team"], MATCH_ORDER, balanced)
    snapshot = when(isnotnull("means"), struct("place", "means"))
    with_means = timelines.trailing(max(window_sizes), build_mean_columns).numbered(
        "place"
    )
    return with_means.running(maxima={"view": snapshot}).rows.selectExpr(
        "match_id",
        "side",
        "team",
        "coalesce(view.place - 1, 0) AS history_count",
        "view.means.*",
    )


def with_previous_match(
    matches: DataFrame,
    templates: Mapping[str, str],
    keep_cols: Sequence[str] = (),
    balanced: bool = False,
    is_fixture: Column | None = None,
) -> DataFrame:
    """As-of join each match to both teams' previous matches, across leagues and seasons.

    ``templates`` maps output names to per-side column templates. Each is returned under the four
    ``PREVIOUS_PREFIXES``, along with ``previous_id_N`` and the match's ``keep_cols``. A previous
    match must start strictly earlier; ties are broken by the greatest ``match_id``.

    Each side of a match adds two events to its team's timeline: a lookup event that reads the
    latest played match, and a played event that sorts after all lookups with the same kick-off.
    Rows where ``is_fixture`` is true add only the lookup event.
    """

    def build_feature_struct(perspective: Callable[[str], Column]) -> Column:
        return struct(
            *(perspective(template).alias(name) for name, template in templates.items())
        )

    played_match = struct(
        *MATCH_ORDER,
        build_feature_struct(own).alias("own"),
        build_feature_struct(opponents).alias("opponent"),
    )
    events = explode_sides(matches).withColumn("is_played", explode(lit([False, True])))
    if is_fixture is not None:
        events = events.filter(~(is_fixture & col("is_played")))
    timelines = events.select(
        *dict.fromkeys([*MATCH_ORDER, *keep_cols]),
        "side",
        "is_played",
        own("team_{}").alias("team"),
        when(col("is_played"), played_match).alias("played"),
    )
    ordered_events = OrderedGroups.of(
        timelines, ["team"], ["kickoff", "is_played", "match_id"], balanced
    )
    team_matches = ordered_events.running(
        maxima={"previous": col("played")}
    ).rows.filter("NOT is_played")
    return pivot_sides(team_matches, ["previous"], keep_cols).selectExpr(
        "match_id",
        *keep_cols,
        *(f"previous_team_{side}.match_id AS previous_id_{side}" for side in SIDES),
        *(
            f"previous_team_{side}.{perspective}.{name} AS {prefix}_{name}"
            for prefix, (side, perspective) in PREVIOUS_PREFIXES.items()
            for name in templates
        ),
    )
