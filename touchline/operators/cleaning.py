"""Deduplicate, validate and normalize raw scraper rows into one typed row per match."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    try_element_at,
    when,
)

from touchline.functions.expressions import collection_literal
from touchline.functions.odds import offered_price
from touchline.functions.outcomes import match_outcome
from touchline.functions.text import parse_kickoff, parse_percent
from touchline.operators.groups import latest, lookup
from touchline.operators.screening import first_per_key
from touchline.schema import PRICES, both_sides

# Maximum number of league aliases to inline as a map literal; larger mappings use a join.
MAX_INLINE_ALIASES = 64
VALIDATED_COLUMNS = ("match_date", "league", *both_sides("team", "goals"), "winner")


def current_rows(raw_matches: DataFrame, wide: bool = False) -> DataFrame:
    """Return the latest row for each match, even if it is a stub from a failed fetch.

    Set ``wide`` for jobs that need wide rows, where it is cheaper to find the matches with
    duplicates first and shuffle only those.
    """
    if wide:
        return first_per_key(raw_matches, "match_id", [desc("row_id")])
    return latest(raw_matches, ["match_id"], "row_id")


def get_latest_rows_for_season(raw_matches: DataFrame, season: str) -> DataFrame:
    """Return ``current_rows`` filtered to one season, reading only IDs from other seasons."""
    in_season = col("season") == season
    by_match = raw_matches.filter(~in_season).groupBy("match_id")
    other_season_ids = by_match.agg(F.max("row_id").alias("_last"))
    joined = current_rows(raw_matches.filter(in_season)).join(
        other_season_ids, "match_id", "left"
    )
    return joined.filter("_last IS NULL OR _last < row_id").select(raw_matches.columns)


def alias_leagues(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map old league names to new ones and flag the affected rows as ``renamed``."""
    alias_lookup = aliases.selectExpr("old_name AS league", "league AS _new_name")
    alias_rows = alias_lookup.take(MAX_INLINE_ALIASES + 1)
    if len(alias_rows) <= MAX_INLINE_ALIASES:
        new_name = try_element_at(
            collection_literal(dict(alias_rows), "map<string, string>"), "league"
        )
        mapped = matches.withColumn("_new_name", new_name)
    else:
        join = matches.join if matches.isStreaming else partial(lookup, matches)
        mapped = join(alias_lookup, ["league"], "left").select(
            *matches.columns, "_new_name"
        )
    updates = {
        "league": coalesce("_new_name", "league"),
        "renamed": isnotnull("_new_name"),
    }
    return mapped.withColumns(updates).drop("_new_name")


def _rejection_reason() -> Column:
    outcome = match_outcome(col("goals_1"), col("goals_2"))
    return (
        when(expr("coalesce(match_date, league, team_1, team_2) IS NULL"), "stub")
        .when(expr("league IS NULL"), "no_league")
        .when(expr("team_1 IS NULL OR team_2 IS NULL"), "no_team")
        .when(expr("team_1 = team_2"), "same_team")
        .when(expr("goals_1 IS NULL OR goals_2 IS NULL OR winner IS NULL"), "no_result")
        .when(outcome != col("winner"), "winner_disagrees")
        .when(isnull(parse_kickoff("match_date")), "bad_date")
    )


def is_valid() -> Column:
    """Check that a row has a league, two distinct teams, a consistent result and a valid date."""
    return isnull(_rejection_reason())


def rejected_matches(latest_rows: DataFrame) -> DataFrame:
    """Return the header columns and first rejection ``reason`` for each invalid match."""
    rejected = latest_rows.withColumn("reason", _rejection_reason()).filter(
        "reason IS NOT NULL"
    )
    return rejected.select("match_id", "row_id", "season", "reason", *VALIDATED_COLUMNS)


def valid_matches(latest_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return valid rows with league aliases applied and ``match_date`` parsed into ``kickoff``."""
    return (
        alias_leagues(latest_rows.filter(is_valid()), aliases)
        .withColumn("match_date", parse_kickoff("match_date"))
        .withColumnRenamed("match_date", "kickoff")
        .drop("renamed")
    )


def null_unavailable_odds(matches: DataFrame, keep_zero: bool = False) -> DataFrame:
    """Round the six odds columns to cents and replace the site's 0 and -1 sentinels with null.

    With ``keep_zero``, only negative odds become null and all other values are left unchanged.
    """

    def clean_price(price: Column) -> Column:
        return when(price >= 0, price) if keep_zero else offered_price(price)

    return matches.withColumns({name: clean_price(col(name)) for name in PRICES})


def _normalize_values(matches: DataFrame) -> DataFrame:
    parsed = matches.withColumns(
        {name: parse_percent(name) for name in both_sides("possession")}
    )
    return null_unavailable_odds(parsed)


def clean_rows(latest_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return ``valid_matches`` with numeric possession and unavailable odds set to null."""
    return _normalize_values(valid_matches(latest_rows, aliases)).drop("row_id")


def validate_rows(latest_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return all rows in the ``clean_rows`` schema, plus a ``status`` of kept or rejected.

    Rejected rows have a ``rejection`` struct with the ``reason``, ``row_id`` and raw header values.
    """
    rejection = struct("reason", "row_id", *VALIDATED_COLUMNS)
    validated = latest_rows.withColumn("reason", _rejection_reason()).withColumns(
        {
            "match_date": parse_kickoff("match_date"),
            "rejection": when(isnotnull("reason"), rejection),
            "status": expr("if(reason IS NULL, 'kept', 'rejected')"),
        }
    )
    normalized = _normalize_values(alias_leagues(validated, aliases)).withColumnRenamed(
        "match_date", "kickoff"
    )
    return normalized.drop("row_id", "reason", "renamed")


def clean_matches(
    raw_matches: DataFrame, aliases: DataFrame, wide: bool = False
) -> DataFrame:
    """Deduplicate to the latest row per match, then apply ``clean_rows``.

    A rejected row does not fall back to an earlier one: the scraper stored it as a correction.
    """
    return clean_rows(current_rows(raw_matches, wide), aliases)


def fixtures(latest_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return cleaned rows for matches that have no score yet but are otherwise valid."""
    placeholder_result = dict.fromkeys([*both_sides("goals"), "winner"], lit(0))
    unplayed = latest_rows.filter("goals_1 IS NULL AND goals_2 IS NULL")
    return clean_rows(unplayed.withColumns(placeholder_result), aliases).drop(
        *placeholder_result
    )
