"""In-season and final league standings. Teams tied on points share a rank."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    inline,
    lag,
    lit,
    sequence,
    when,
)

from touchline.functions.outcomes import league_points
from touchline.operators.groups import (
    broadcast_join,
    find_hot_keys,
    lookup,
    compute_group_sizes,
    skew_join,
    top_n_per_group,
)
from touchline.operators.ordered import OrderedGroups
from touchline.operators.teams import (
    MATCH_ORDER,
    opponents,
    own,
    result_indicators,
    to_team_matches,
    explode_sides,
)
from touchline.schema import PAGE_STATS, both_sides
from touchline.scratch import materialize

LEAGUE_SEASON_KEYS = ("season", "league")
TEAM_SEASON_KEYS = (*LEAGUE_SEASON_KEYS, "team")
RECORD_COLUMNS = (
    "played",
    "wins",
    "draws",
    "losses",
    "goals_scored",
    "goals_conceded",
    "points",
)


def _points_earned() -> Column:
    indicators = result_indicators()
    return league_points(indicators["wins"], indicators["draws"])


def _numbered_blocks(matches: DataFrame, balanced: bool = False) -> OrderedGroups:
    def flag_block_start(window: WindowSpec) -> dict[str, Column]:
        same_round = col("turn") == lag("turn").over(window)
        return {"_starts_block": when(same_round, 0).otherwise(1)}

    seasons = OrderedGroups.of(matches, ("league", "season"), MATCH_ORDER, balanced)
    return seasons.trailing(1, flag_block_start).running(
        {"block_no": col("_starts_block")}
    )


def with_round_blocks(matches: DataFrame) -> DataFrame:
    """Add ``block_no``, which increments at each round change in a league season, in date order.

    A postponed match therefore forms its own block, as does a match with a null round.
    """
    return _numbered_blocks(matches).rows.drop("_starts_block")


def league_rankings(matches: DataFrame) -> DataFrame:
    """Return two rows per match, with each team's ``ranking`` at the end of the round block.

    Slicing materializes and shuffles the rows three times, so it is only used for skewed league
    seasons. The others are ranked in a single shuffle.
    """
    results = matches.select(
        "match_id", *LEAGUE_SEASON_KEYS, "kickoff", "turn", *both_sides("team", "goals")
    )
    sizes = compute_group_sizes(results, LEAGUE_SEASON_KEYS)
    if sizes.balanced:
        return _compute_rankings(results, balanced=True)
    results = materialize(results)
    hot_keys = find_hot_keys(results, LEAGUE_SEASON_KEYS, sizes)
    non_skewed, skewed = (
        broadcast_join(results, hot_keys, LEAGUE_SEASON_KEYS, how)
        for how in ("anti", "semi")
    )
    return _compute_rankings(non_skewed, balanced=True).unionByName(
        _compute_rankings(skewed, balanced=False)
    )


def _compute_rankings(results: DataFrame, balanced: bool) -> DataFrame:
    """Compute ``league_rankings`` for whole league seasons.

    Ranking every team after every block would take teams x blocks rows. Instead, each point a
    team earns emits an event for the points level it has just exceeded. A team's rank is 1 plus
    the number of teams that have exceeded its level so far, a running count over at most three
    events per match. Each side of a match also emits a query row (``is_question``), sorted after
    its block's events, which reads the team's running points and then the count at that level.
    """
    blocks = _numbered_blocks(results, balanced)
    order_by = ("block_no", "is_question", "match_id", "side")
    is_query = col("is_question")
    level = col("level")
    gain = col("gain")

    entries = (
        to_team_matches(blocks.rows, block_no=col("block_no"))
        .withColumn("is_question", explode(lit([False, True])))
        .withColumn("gain", when(is_query, 0).otherwise(_points_earned()))
        .filter(is_query | (gain > 0))
        .select(*TEAM_SEASON_KEYS, *order_by, "gain")
    )
    running_points = blocks.subdivide(entries, "team", order_by).running(
        {"level": gain}
    )

    levels = when(is_query, array(level)).otherwise(sequence(level - gain, level - 1))
    events = running_points.rows.select(
        *LEAGUE_SEASON_KEYS, *order_by, explode(levels).alias("level")
    )
    level_exceeded = when(is_query, 0).otherwise(1)
    running_counts = blocks.subdivide(events, "level", order_by).running(
        {"teams_ahead": level_exceeded}
    )
    return running_counts.rows.filter(is_query).selectExpr(
        "match_id",
        "side",
        *LEAGUE_SEASON_KEYS,
        "block_no",
        "int(teams_ahead + 1) AS ranking",
    )


def team_records(matches: DataFrame, weight: Column | None = None) -> DataFrame:
    """Sum ``RECORD_COLUMNS`` per team and league season. A ``weight`` of -1 retracts a match."""
    values = (
        lit(1),
        *result_indicators().values(),
        col("scored"),
        col("conceded"),
        _points_earned(),
    )
    team_columns = {
        "team": own("team_{}"),
        "scored": own("goals_{}"),
        "conceded": opponents("goals_{}"),
    }
    team_columns["weight"] = lit(1) if weight is None else weight
    sides = explode_sides(matches).withColumns(team_columns)
    return sides.groupBy(*TEAM_SEASON_KEYS).agg(
        *(
            F.sum(value * col("weight")).alias(name)
            for name, value in zip(RECORD_COLUMNS, values)
        )
    )


def team_statistics(matches: DataFrame) -> DataFrame:
    """Average each statistic for and against each team per league season, ignoring nulls.

    A null red card count means there were none, so it is treated as zero.
    """
    stat_columns = {
        f"{name}_{suffix}": get_value(name + "_{}")
        for name in PAGE_STATS
        for suffix, get_value in (("for", own), ("against", opponents))
    }
    summaries = (
        expr(
            f"struct('{name}' AS stat_name, count(*) AS played, count({name}_for) AS known_count,"
            f" avg({name}_for) AS mean_for, avg({name}_against) AS mean_against)"
        )
        for name in PAGE_STATS
    )
    sides = to_team_matches(
        matches.fillna(0.0, both_sides("red_cards")), **stat_columns
    )
    teams = sides.groupBy(*TEAM_SEASON_KEYS).agg(array(*summaries).alias("summaries"))
    return teams.select(*TEAM_SEASON_KEYS, inline("summaries"))


def sum_team_records(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum two ``team_records`` tables per team and league season."""
    sums = (F.sum(name).alias(name) for name in RECORD_COLUMNS)
    return left.unionByName(right).groupBy(*TEAM_SEASON_KEYS).agg(*sums)


def rank_teams(records: DataFrame) -> DataFrame:
    """Add each team's ``ranking`` by points within its league season.

    The window runs over distinct point totals; n matches produce at most about sqrt(6n) of them.
    """
    keys = [*LEAGUE_SEASON_KEYS, "points"]
    window = Window.partitionBy(*LEAGUE_SEASON_KEYS).orderBy(desc("points"))
    ranking = F.sum("count").over(window) - col("count") + 1
    ranks = (
        records.groupBy(*keys)
        .count()
        .select(*keys, ranking.cast("int").alias("ranking"))
    )
    return skew_join(records, ranks, keys).select(*records.columns, "ranking")


def final_standings(matches: DataFrame) -> DataFrame:
    """Return each league's final standings, with each team's previous-season league and rank.

    If a team name appears in several leagues in the previous season, prefer the same league and
    fall back to the first league by name.
    """
    standings = materialize(rank_teams(materialize(team_records(matches))))
    seasons = OrderedGroups.of(
        standings.select("season").distinct(), [], ["season"]
    ).trailing(1, lambda window: {"previous_season": lag("season").over(window)})
    previous_standings = standings.selectExpr(
        "season AS previous_season",
        "team",
        "league",
        "struct(league, ranking) AS same_league",
    )
    join_keys = ["previous_season", "team"]
    first_league = top_n_per_group(
        previous_standings, join_keys, ["league"], 1
    ).selectExpr(*join_keys, "same_league AS first_league")
    with_fallback = skew_join(
        lookup(standings, seasons.rows, ["season"]), first_league, join_keys
    )
    return with_fallback.join(
        previous_standings, [*join_keys, "league"], "left"
    ).selectExpr(
        *standings.columns,
        "coalesce(same_league, first_league).league AS previous_league",
        "coalesce(same_league, first_league).ranking AS previous_ranking",
    )
