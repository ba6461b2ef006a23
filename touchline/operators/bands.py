"""Find profitable odds bands and the worst-performing leagues within them."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    try_element_at,
)

from touchline.functions.expressions import collection_literal, rounded_quotient
from touchline.operators.groups import repartition_by_row_count, top_n_per_group
from touchline.operators.ordered import OrderedGroups
from touchline.operators.selection import filter_odds_range
from touchline.scratch import materialize

Bands = Mapping[str, tuple[float, float]]

# Default band per market: the minimum and maximum odds to bet on.
STANDARD_BANDS: Bands = {
    "1": (1.02, 1.66),
    "x": (3.45, 3.70),
    "2": (1.30, 2.24),
    "1x": (1.23, 1.37),
    "12": (1.07, 1.23),
    "x2": (1.04, 1.36),
}
# Minimum number of bets required to compute a mean profit.
MIN_BETS = 2
# Default fraction of a market's bets covered by a candidate band.
RUN_SHARE = Fraction(1, 5)


def _mean_profit(profit_cents: Column, bet_count: Column) -> Column:
    """Compute the mean profit with exact arithmetic, rounded to three decimals."""
    return rounded_quotient(profit_cents * 10, bet_count) / 1000


def get_market_band(market: Column, bands: Bands) -> Column:
    """Return the market's [low, high] odds, or null if it has no band."""
    return try_element_at(
        collection_literal(dict(bands), "map<string, array<double>>"), market
    )


def best_odds_ranges(
    bets: DataFrame, keys: Sequence[str], shares: Sequence[Fraction]
) -> DataFrame:
    """Find the most profitable run of bets per group and ``share_no``.

    A run is a sliding window covering that share of the group's bets, sorted by odds. Its profit
    is the difference of two prefix sums. Each bet emits one term for the run it starts and one for
    the run it ends, so the cost is linear regardless of run length. Means are compared at three
    decimals, with ties broken by lowest odds.
    """
    profit = col("profit_cents")
    projected = materialize(bets.select(*keys, "cents", "match_id", "profit_cents"))
    prefix_sums = OrderedGroups.of(projected, keys, ["cents", "match_id"]).running(
        {"place": lit(1), "prefix_sum": profit}, totals={"bets": lit(1)}
    )
    endpoint_terms = array(
        expr("struct(place AS run_start, profit_cents - prefix_sum AS term)"),
        expr("struct(place - run_length + 1 AS run_start, prefix_sum AS term)"),
    )
    run_lengths = (
        expr(f"bets * {share.numerator} div {share.denominator}") for share in shares
    )
    keys = [*keys, "share_no"]
    endpoints = (
        prefix_sums.rows.select(
            "*", posexplode(array(*run_lengths)).alias("share_no", "run_length")
        )
        .filter(col("run_length") >= MIN_BETS)
        .select(*keys, "bets", "run_length", "cents", inline(endpoint_terms))
        .filter("run_start BETWEEN 1 AND bets - run_length + 1")
    )
    # A run's endpoints are rarely in the same partition, so map-side aggregation would not help.
    runs = (
        repartition_by_row_count(
            endpoints, [*keys, "run_start"], projected.count() * len(shares) * 2
        )
        .groupBy(*keys, "bets", "run_length", "run_start")
        .agg(
            _mean_profit(F.sum("term"), col("run_length")).alias("mean_profit"),
            (F.min("cents") / 100).alias("band_low"),
            (F.max("cents") / 100).alias("band_high"),
        )
    )
    return top_n_per_group(runs, keys, [desc("mean_profit"), "run_start"], 1).drop(
        "run_start"
    )


def best_odds_range(
    bets: DataFrame, keys: Sequence[str] = ("market",), share: Fraction = RUN_SHARE
) -> DataFrame:
    """Return ``best_odds_ranges`` for a single share."""
    return best_odds_ranges(bets, keys, [share]).drop("share_no")


def profit_by(
    bets: DataFrame, keys: Sequence[str], count_col: str | None = None
) -> DataFrame:
    """Compute mean profit and min/max odds for each group with at least ``MIN_BETS`` bets.

    Each row counts as one bet unless ``count_col`` names a column of pre-aggregated bet counts.
    """
    bet_count = F.sum(count_col) if count_col else count("*")
    return (
        bets.groupBy(*keys)
        .agg(
            bet_count.alias("bets"),
            _mean_profit(F.sum("profit_cents"), bet_count).alias("mean_profit"),
            F.min("odds").alias("odds_min"),
            F.max("odds").alias("odds_max"),
        )
        .filter(col("bets") >= MIN_BETS)
    )


def league_band_profit(bets: DataFrame, bands: Bands = STANDARD_BANDS) -> DataFrame:
    """Compute ``profit_by`` per league and market for bets within the market's band."""
    band = get_market_band(col("market"), bands)
    return profit_by(
        filter_odds_range(bets, "odds", band[0], band[1]), ["league", "market"]
    )


def rank_leagues(league_profits: DataFrame) -> DataFrame:
    """Add ``worst_rank``, ranking each market's leagues by ascending mean profit."""
    market_groups = OrderedGroups.of(
        league_profits, ["market"], ["mean_profit", "league"]
    )
    ranked = market_groups.numbered("worst_rank").rows
    return ranked.withColumn("worst_rank", col("worst_rank").cast("int"))


def worst_leagues(
    league_profits: DataFrame, per_market: int = 3, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the least profitable leagues per market and any additional grouping ``keys``."""
    return top_n_per_group(
        league_profits, [*keys, "market"], ["mean_profit", "league"], per_market
    )


def worst_league_votes(
    league_profits: DataFrame, per_market: int = 3, keys: Sequence[str] = ()
) -> DataFrame:
    """Rank the leagues in ``worst_leagues`` by the number of markets that list them."""
    votes = (
        worst_leagues(league_profits, per_market, keys)
        .groupBy(*keys, "league")
        .agg(
            count("*").alias("votes"),
            array_join(sort_array(collect_list("market")), ",").alias("markets"),
        )
    )
    # Safe to collect into one row: there are few markets, each with at most `per_market` leagues.
    ranking = sort_array(
        collect_list(struct(-col("votes"), "league", "votes", "markets"))
    )
    return (
        votes.groupBy(*keys)
        .agg(ranking.alias("ranking"))
        .select(*keys, posexplode("ranking"))
        .selectExpr(
            *keys, "col.league", "col.votes", "col.markets", "pos + 1 AS vote_rank"
        )
    )
