"""Detect competitions that share a league name, and leagues renamed between seasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    struct,
    when,
)

from touchline.operators.cleaning import alias_leagues
from touchline.operators.components import connected_components
from touchline.operators.groups import lookup, salted_join, skew_join
from touchline.operators.ordered import OrderedGroups
from touchline.operators.standings import LEAGUE_SEASON_KEYS, TEAM_SEASON_KEYS
from touchline.schema import both_sides
from touchline.scratch import materialize

COMPETITION_KEYS = (*LEAGUE_SEASON_KEYS, "first_team")
PAIRING_KEYS = (*LEAGUE_SEASON_KEYS, *both_sides("team"))


def _explode_teams() -> Column:
    return explode(array(*both_sides("team"))).alias("team")


def _team_season_key(team: Column) -> Column:
    return struct(*LEAGUE_SEASON_KEYS, team.alias("team"))


def build_pairings(matches: DataFrame) -> DataFrame:
    """Count ``meetings`` by ``PAIRING_KEYS`` and add the ``first_team`` of each competition.

    A competition is a connected component of the teams in a league season, with matches as edges.
    """
    pairings = materialize(
        matches.groupBy(*PAIRING_KEYS).agg(count("*").alias("meetings"))
    )
    max_node, min_node = (
        _team_season_key(func(*both_sides("team"))) for func in (greatest, least)
    )
    edges = pairings.withColumn("node", max_node)
    components = connected_components(edges.withColumn("root", min_node))
    return skew_join(edges, components, ["node"]).selectExpr(
        *pairings.columns, "root.team AS first_team"
    )


def audit_schedules(pairings: DataFrame) -> DataFrame:
    """Compare each competition's ``build_pairings`` rows with a full home-and-away schedule."""
    teams = (
        pairings.select(*COMPETITION_KEYS, "meetings", _explode_teams())
        .groupBy(*COMPETITION_KEYS, "team")
        .agg(F.sum("meetings").alias("played"), count("*").alias("pairings"))
    )
    competitions = materialize(
        teams.groupBy(*COMPETITION_KEYS).agg(
            expr("count(*) AS team_count"),
            expr("sum(played) div 2 AS match_count"),
            expr("count(*) * (count(*) - 1) - sum(pairings) div 2 AS missing_pairings"),
            expr("sum(played - pairings) div 2 AS extra_matches"),
            expr("min(played) AS min_played"),
            expr("max(played) AS max_played"),
        )
    )
    competition_counts = competitions.groupBy(*LEAGUE_SEASON_KEYS).agg(
        count("*").alias("competition_count")
    )
    schedule_kind = (
        when(col("extra_matches") > 0, "irregular")
        .when(col("missing_pairings") > 0, "incomplete")
        .otherwise("complete")
    )
    metric_columns = competitions.drop(*COMPETITION_KEYS).columns
    return lookup(competitions, competition_counts, LEAGUE_SEASON_KEYS).select(
        *COMPETITION_KEYS,
        "competition_count",
        *metric_columns,
        schedule_kind.alias("schedule_kind"),
    )


def _rank_teams_by_rarity(matches: DataFrame) -> DataFrame:
    """Rank each league season's teams by how many league seasons they appear in, rarest first."""
    members = materialize(
        matches.select(*LEAGUE_SEASON_KEYS, _explode_teams()).distinct()
    )
    seasons = OrderedGroups.of(members.select("season").distinct(), [], ["season"])
    with_season_no = lookup(members, seasons.numbered("season_no").rows, ["season"])
    with_counts = materialize(
        skew_join(with_season_no, members.groupBy("team").count(), ["team"])
    )
    rarest_first = OrderedGroups.of(with_counts, LEAGUE_SEASON_KEYS, ["count", "team"])
    ranked = rarest_first.numbered("rarity", size="teams").rows
    return materialize(ranked.select(*TEAM_SEASON_KEYS, "season_no", "rarity", "teams"))


def league_renames(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Find differently named leagues in consecutive seasons sharing most of the smaller one's teams.

    Uses prefix filtering: any such pair must share a team from the rarer half of the smaller
    league, so only those teams generate candidates. This keeps a very common team name from pairing
    up all of its leagues. Salted joins handle the skew from common names and very large leagues.
    """
    members = _rank_teams_by_rarity(matches)
    league = struct("season_no", *LEAGUE_SEASON_KEYS, "teams")
    smaller_members = members.select(league.alias("smaller"), "team", "rarity")
    larger_members = members.select(league.alias("larger"), "team", "season_no")
    adjacent_seasons = explode(
        array(*(col("smaller.season_no") + offset for offset in (-1, 1)))
    )
    prefix_teams = smaller_members.filter("2 * rarity <= smaller.teams + 1").withColumn(
        "season_no", adjacent_seasons
    )
    candidates = (
        salted_join(larger_members, prefix_teams, ["season_no", "team"])
        .filter("smaller.league != larger.league")
        .filter("(smaller.teams, smaller.season_no) < (larger.teams, larger.season_no)")
        .select("smaller", "larger")
        .distinct()
    )
    pairs = (
        salted_join(smaller_members, candidates, ["smaller"])
        .join(larger_members, ["larger", "team"], "semi")
        .groupBy(
            least("smaller", "larger").alias("old"),
            greatest("smaller", "larger").alias("new"),
        )
        .agg(count("*").alias("shared_teams"))
        .filter("2 * shared_teams > least(old.teams, new.teams)")
        .selectExpr(
            "new.season",
            *(
                f"{version}.{field} AS {version}_{field}"
                for field in ("league", "teams")
                for version in ("old", "new")
            ),
            "shared_teams",
        )
    )
    active_leagues = members.filter("rarity = 1").selectExpr(
        "season", "league AS old_league", "rarity"
    )
    enriched = pairs.join(active_leagues, ["season", "old_league"], "left")
    for version in ("old", "new"):
        aliased = alias_leagues(
            enriched.withColumn("league", col(f"{version}_league")), aliases
        )
        enriched = aliased.withColumnRenamed("league", f"{version}_alias")
    return enriched.selectExpr(
        *pairs.columns,
        "rarity IS NULL AS old_name_ended",
        "old_alias = new_alias AS aliased",
    )
