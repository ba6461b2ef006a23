"""Bet settlement and unit-stake profit analysis for offered odds."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lag,
    lit,
    posexplode,
    posexplode_outer,
    reverse,
    sign,
    struct,
    transform,
    when,
)

from touchline.functions import odds
from touchline.functions.expressions import (
    collection_literal,
    safe_ratio,
    rounded_quotient,
)
from touchline.functions.text import parse_number
from touchline.operators.groups import repartition_by_row_count
from touchline.operators.screening import split_by_bloom_filter
from touchline.operators.selection import in_leagues
from touchline.schema import RESULT_MARKETS, both_sides
from touchline.scratch import materialize


class Bins(NamedTuple):
    """Equal-width price bins from ``low`` to ``high``, with all values in cents."""

    low: int
    high: int
    step: int

    def edges(self) -> list[dict[str, float]]:
        """Return the lower and upper bound of each bin as decimal odds."""
        return [
            {"bin_low": low / 100, "bin_high": min(low + self.step, self.high) / 100}
            for low in range(*self)
        ]


# Price ranges that cover most of the bets in each market.
ODDS_BINS = {
    "1": Bins(100, 300, 20),
    "x": Bins(260, 460, 20),
    "2": Bins(100, 300, 20),
    "1x": Bins(100, 160, 5),
    "12": Bins(100, 160, 5),
    "x2": Bins(100, 160, 5),
}

_MATCH_COLUMNS = ["match_id", "season", "league", *both_sides("goals"), "winner"]
_LINE_KEY = ["match_id", "market", "line_value"]


def _settle_bets(bets: DataFrame, won: Column) -> DataFrame:
    bets = bets.withColumns({"cents": odds.to_cents(col("odds")), "won": won})
    return bets.withColumn("profit_cents", odds.profit_cents(col("won"), col("cents")))


def _result_offers(matches: DataFrame, markets: Sequence[str]) -> DataFrame:
    """Unpivot to one row per match and result market, including null prices."""
    prices = [col(f"bet_{market}").alias(market) for market in markets]
    return matches.unpivot(_MATCH_COLUMNS, prices, "market", "odds")


def _offer(line_value: Column, market: Column, price: Column) -> Column:
    bet = struct(line_value.alias("line_value"), market.alias("market"))
    return struct(bet.alias("bet"), price.alias("odds"))


def _offers(
    matches: DataFrame,
    result_markets: Sequence[str] = (),
    keep: Sequence[str] = _MATCH_COLUMNS,
) -> DataFrame:
    """Explode each match into its parseable, priced market cells and the given ``result_markets``.

    Cells for the same bet are deduplicated within the match's row, keeping the last one.
    """

    def parse_cell(cell: Column) -> Column:
        name = cell["cell_name"]
        return _offer(
            odds.cell_line(name),
            odds.cell_market(name),
            odds.offered_price(cell["odds"]),
        )

    reversed_offers = F.filter(
        transform(reverse("market_cells"), parse_cell),
        lambda offer: offer["bet"]["line_value"].isNotNull()
        & offer["odds"].isNotNull(),
    )
    null_line = lit(None).cast("double")
    result_offers = (
        _offer(null_line, lit(market), col(f"bet_{market}"))
        for market in result_markets
    )
    return (
        matches.select(
            *keep,
            concat(coalesce(reversed_offers, array()), array(*result_offers)).alias(
                "offers"
            ),
        )
        .withColumn("bets", col("offers.bet"))
        .select(*keep, "bets", posexplode_outer("offers").alias("position", "offer"))
        .filter("array_position(bets, offer.bet) = position + 1")
        .select(*keep, "offer.bet.market", "offer.bet.line_value", "offer.odds")
    )


def _covers_winner() -> Column:
    return odds.result_bet_won(col("market"), col("winner"))


def _line_margin(reverse_away_line: bool = False) -> Column:
    bet_columns = map(col, ("market", "line_value", "goals_1", "goals_2"))
    return odds.line_bet_edge(*bet_columns, reverse_away_line)


def unpivot_markets(matches: DataFrame) -> DataFrame:
    """Return one row per match, line market and line, with its ``odds``."""
    return _offers(matches)


def unreadable_cells(matches: DataFrame) -> DataFrame:
    """Count the cells that ``unpivot_markets`` cannot parse, by season and cell name."""
    cells = matches.select(
        "season", explode("market_cells.cell_name").alias("cell_name")
    )
    invalid_cells = cells.filter(odds.cell_line(col("cell_name")).isNull())
    return invalid_cells.groupBy("season", "cell_name").agg(
        count("*").alias("cell_count")
    )


def result_bets(
    matches: DataFrame, markets: Sequence[str] = RESULT_MARKETS
) -> DataFrame:
    """Settle a bet on each offered result price, adding ``cents``, ``won`` and ``profit_cents``."""
    return _settle_bets(_result_offers(matches, markets), _covers_winner()).filter(
        "cents IS NOT NULL"
    )


def all_bets(matches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Settle a bet on every offered price. ``line_value`` is null for result markets."""
    offers = _offers(matches, RESULT_MARKETS, [*_MATCH_COLUMNS, *keep])
    won = when(isnull("line_value"), _covers_winner()).otherwise(_line_margin() > 0)
    return _settle_bets(offers, won).filter("cents IS NOT NULL")


def line_profit(
    matches: DataFrame, refund_on_line: bool = False, reverse_away_line: bool = False
) -> DataFrame:
    """Aggregate bets, wins, losses and mean profit by season, line market and line.

    By default, a push (a score exactly on the line) counts as a loss, and a zero-profit win at
    odds of 1.00 counts as neither a win nor a loss. With ``refund_on_line``, pushes are refunded
    and bets are classified as wins, refunds or losses by the score alone.
    """
    margin = col("edge")
    bets = _settle_bets(
        unpivot_markets(matches).withColumn("edge", _line_margin(reverse_away_line)),
        margin > 0,
    )
    profit = col("profit_cents")
    outcomes = {"wins": profit > 0, "losses": margin <= 0}
    if refund_on_line:
        profit = when(margin == 0, 0).otherwise(profit)
        outcomes = {"wins": margin > 0, "losses": margin < 0, "refunds": margin == 0}
    return bets.groupBy("season", "market", "line_value").agg(
        count("*").alias("bets"),
        *(count_if(condition).alias(name) for name, condition in outcomes.items()),
        (F.sum(profit) / (count("*") * odds.STAKE_CENTS)).alias("mean_profit"),
    )


def scoped_bin_profit(
    matches: DataFrame, bins: Mapping[str, Bins], scopes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute ``odds_bin_profit`` for multiple scopes in a single pass.

    ``scopes`` maps each ``scope_name`` to the leagues it excludes.
    """
    market = col("market")
    price_bin = coalesce(
        *(
            when(market == name, odds.odds_bin(col("cents"), *bin_spec))
            for name, bin_spec in bins.items()
        )
    )
    matching_scopes = array(
        *(
            when(~in_leagues(excluded_leagues), name)
            for name, excluded_leagues in scopes.items()
        )
    )
    # Aggregate excluded bets too, so that their season still appears in the output.
    bin_totals = (
        _settle_bets(_result_offers(matches, list(bins)), _covers_winner())
        .groupBy(
            "season",
            "market",
            price_bin.alias("price_bin"),
            matching_scopes.alias("scopes"),
        )
        .agg(
            count_if("won").alias("wins"),
            count_if(~col("won")).alias("losses"),
            F.sum("profit_cents").alias("profit"),
        )
    )
    edges = collection_literal(
        {name: bin_spec.edges() for name, bin_spec in bins.items()},
        "map<string, array<struct<bin_low: double, bin_high: double>>>",
    )
    in_bin_and_scope = "price_bin = bin_no AND array_contains(scopes, scope_name)"
    wins, losses, profit = (
        expr(f"sum(if({in_bin_and_scope}, {name}, 0))")
        for name in ("wins", "losses", "profit")
    )
    return (
        bin_totals.select("*", posexplode(edges[market]).alias("bin_no", "bin"))
        .withColumn("scope_name", explode(lit(list(scopes))))
        .groupBy(
            "scope_name", "season", "market", "bin_no", "bin.bin_low", "bin.bin_high"
        )
        .agg(
            wins.alias("wins"),
            losses.alias("losses"),
            safe_ratio(profit, (wins + losses) * odds.STAKE_CENTS).alias("mean_profit"),
        )
    )


def odds_bin_profit(
    matches: DataFrame,
    bins: Mapping[str, Bins] = ODDS_BINS,
    excluded_leagues: Sequence[str] = (),
) -> DataFrame:
    """Aggregate wins, losses and mean profit by season, market and price bin.

    Empty bins are filled with zeros.
    """
    return scoped_bin_profit(matches, bins, {"only": excluded_leagues}).drop(
        "scope_name"
    )


def count_price_inconsistencies(matches: DataFrame) -> DataFrame:
    """Count how often a less likely bet pays less than a likelier one, per match and line market.

    ``order_breaks`` compares adjacent lines. ``result_breaks`` compares handicaps with the same
    side's win price, which is equivalent to a half-goal handicap. Markets with no inconsistencies
    are omitted.
    """
    offers = _offers(matches, keep=["match_id", "season", *both_sides("bet")])
    market = col("market")
    cents = odds.to_cents(col("odds"))
    expected_sign = when(market.isin("above", "handicap_2"), 1).otherwise(-1)
    # A match's lines come from one stored row, so window partitions stay small.
    price_diff = cents - lag(cents).over(
        Window.partitionBy("match_id", "market").orderBy("line_value")
    )
    win_price_diff = coalesce(
        *(
            when(market == f"handicap_{side}", sign(col("line_value") - win_line))
            * (cents - odds.to_cents(col(f"bet_{side}")))
            for side, win_line in ((1, -0.5), (2, 0.5))
        )
    )
    return (
        offers.withColumn("rise", price_diff)
        .groupBy("match_id", "market", "season")
        .agg(
            count("*").alias("line_count"),
            count_if(col("rise") * expected_sign < 0).alias("order_breaks"),
            count_if(win_price_diff * expected_sign < 0).alias("result_breaks"),
        )
        .filter("order_breaks + result_breaks > 0")
    )


def price_calibration(bets: DataFrame) -> DataFrame:
    """Compare implied probability with the observed win rate, by market and 10% probability bin."""
    probability_bin = expr("int(least(1000 div cents, 9))").alias("tenth")
    bet_count, wins = count("*"), count_if("won")
    return bets.groupBy("market", probability_bin).agg(
        bet_count.alias("bets"),
        wins.alias("wins"),
        avg(odds.implied_probability(col("odds"))).alias("mean_implied"),
        (wins / bet_count).alias("win_rate"),
        (rounded_quotient(bet_count * 100, when(wins > 0, wins)) / 100).alias(
            "break_even_odds"
        ),
    )


def page_prices(line_odds: DataFrame) -> DataFrame:
    """Unpivot page prices using the ``unpivot_markets`` naming. Bets are not deduplicated."""
    is_totals = col("market") == "totals"
    line_text = col("line_text")
    line_value = when(~is_totals & (line_text == "-"), 0.0).otherwise(
        parse_number(line_text) + 0.0
    )
    side_offers = (
        struct(
            when(is_totals, direction).otherwise(f"handicap_{side}").alias("market"),
            col(f"odds_{side}").alias("odds"),
        )
        for side, direction in ((1, "above"), (2, "below"))
    )
    prices = line_odds.select(
        "match_id", line_value.alias("line_value"), inline(array(*side_offers))
    )
    return prices.filter("line_value IS NOT NULL AND odds > 0")


def reconcile_prices(stored_df: DataFrame, page_df: DataFrame) -> DataFrame:
    """Return mismatches between stored and page prices, for matches priced in both sources."""
    page_df = materialize(page_df.selectExpr(*_LINE_KEY, "odds AS page_odds"))
    stored_df, _ = split_by_bloom_filter(
        stored_df.selectExpr(*_LINE_KEY, "odds AS stored_odds"), page_df, "match_id"
    )
    combined_df = materialize(stored_df).unionByName(page_df, allowMissingColumns=True)
    stored_odds = col("stored_odds")
    page_odds = col("page_odds")
    mismatch_type = (
        when(page_odds.isNull(), "stored_only")
        .when(stored_odds.isNull(), "page_only")
        .when(stored_odds != F.round(page_odds, 2), "differs")
    )
    # A match's prices come from one stored row and two pages, so window partitions stay small.
    window = Window.partitionBy("match_id")
    in_both_sources = (count(stored_odds).over(window) > 0) & (
        count(page_odds).over(window) > 0
    )
    return (
        repartition_by_row_count(combined_df, ["match_id"], combined_df.count())
        .groupBy(*_LINE_KEY)
        .agg(
            F.min(stored_odds).alias("stored_odds"), F.min(page_odds).alias("page_odds")
        )
        .withColumns({"finding": mismatch_type, "in_both": in_both_sources})
        .filter("in_both AND finding IS NOT NULL")
        .drop("in_both")
    )
