"""Flat-stake betting profit analysis and backtests by odds, line and league."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from touchline.operators import (
    backtests,
    bands,
    evaluation,
    markets,
    selection,
    value_bets,
)
from touchline.operators.bands import RUN_SHARE, STANDARD_BANDS, Bands
from touchline.operators.markets import ODDS_BINS, Bins
from touchline.plans.inputs import load_clean_matches
from touchline.schema import PRICES, RESULT_MARKETS, both_sides
from touchline.scratch import materialize, temporary_steps
from touchline.sources.store import Outputs
from touchline.sources.tables import read_table

# Minimum and maximum odds to include; None means unbounded.
PriceBounds = tuple[float | None, float | None]

STAKE_TAX_RATE = Fraction(12, 100)

_RESULT_COLUMNS = ("match_id", "season", "league", *both_sides("goals"), "winner")


def _get_bets_in_odds_range(
    matches: DataFrame,
    price_bounds: PriceBounds,
    market_names: Sequence[str] = RESULT_MARKETS,
) -> DataFrame:
    bets = markets.result_bets(matches, market_names)
    return selection.filter_odds_range(bets, "odds", *price_bounds)


def _load_result_bets(spark: SparkSession, input_dir: str) -> DataFrame:
    return markets.result_bets(load_clean_matches(spark, input_dir))


def unreadable_market_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count totals and handicap cells with no parseable market and line name, per season."""
    return markets.unreadable_cells(load_clean_matches(spark, input_dir))


def unpivot_markets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot the dynamically named totals and handicap cells into a long-format odds table.

    Names that cannot be parsed are written to ``unreadable_cells``.
    """
    matches = materialize(
        load_clean_matches(spark, input_dir, *_RESULT_COLUMNS, "market_cells")
    )
    Outputs(spark, output_dir).table("unreadable_cells").replace(
        markets.unreadable_cells(matches)
    )
    return markets.unpivot_markets(matches).select(
        "match_id", "market", "line_value", "season", "odds"
    )


def settle_bets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Settle a unit stake on every offered price: result, double chance, totals and handicap."""
    return markets.all_bets(load_clean_matches(spark, input_dir)).selectExpr(
        "match_id",
        "market",
        "line_value",
        "odds",
        "won",
        "profit_cents / 100 AS profit",
    )


def odds_bin_profit(
    spark: SparkSession,
    input_dir: str,
    bins: Mapping[str, Bins] = ODDS_BINS,
    excluded_leagues: Sequence[str] = (),
) -> DataFrame:
    """Compute profit by odds bin and season for the six result markets."""
    return markets.odds_bin_profit(
        load_clean_matches(spark, input_dir), bins, excluded_leagues
    )


def line_profit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute wins, losses and mean profit per season for every totals and handicap line."""
    return markets.line_profit(load_clean_matches(spark, input_dir))


def line_profit_with_refunds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recompute line profits with bookmaker settlement rules to check suspicious handicap gains.

    A push (a bet that lands on its line) is refunded, and the away side gets the opposite handicap.
    """
    matches = load_clean_matches(spark, input_dir)
    return markets.line_profit(matches, refund_on_line=True, reverse_away_line=True)


def best_odds_range(
    spark: SparkSession,
    input_dir: str,
    run_share: Fraction = RUN_SHARE,
    price_bounds: PriceBounds = (None, None),
    market_names: Sequence[str] = RESULT_MARKETS,
    excluded_leagues: Sequence[str] = (),
) -> DataFrame:
    """Find each result market's most profitable odds band covering ``run_share`` of its bets."""
    matches = selection.exclude_leagues(
        load_clean_matches(spark, input_dir), excluded_leagues
    )
    return bands.best_odds_range(
        _get_bets_in_odds_range(matches, price_bounds, market_names), share=run_share
    )


def best_odds_range_by_league(
    spark: SparkSession,
    input_dir: str,
    run_share: Fraction = RUN_SHARE,
    price_bounds: PriceBounds = (None, None),
    market_names: Sequence[str] = RESULT_MARKETS,
) -> DataFrame:
    """Find the most profitable odds band for each league and market."""
    bets = _get_bets_in_odds_range(
        load_clean_matches(spark, input_dir), price_bounds, market_names
    )
    return bands.best_odds_range(bets, ["league", "market"], run_share)


def league_band_profit(
    spark: SparkSession, input_dir: str, price_bands: Bands = STANDARD_BANDS
) -> DataFrame:
    """Compute and rank each league's profit within each market's odds band."""
    profits = bands.league_band_profit(_load_result_bets(spark, input_dir), price_bands)
    return bands.rank_leagues(materialize(profits))


def worst_league_votes(
    spark: SparkSession, input_dir: str, price_bands: Bands = STANDARD_BANDS
) -> DataFrame:
    """Rank leagues by the number of markets in which they are among the three least profitable."""
    profits = bands.league_band_profit(_load_result_bets(spark, input_dir), price_bands)
    return bands.worst_league_votes(profits)


def implied_probability_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare implied probabilities with observed win rates."""
    return markets.price_calibration(_load_result_bets(spark, input_dir))


def betting_band_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    leagues_to_exclude: int = 3,
    run_share: Fraction = RUN_SHARE,
    price_bounds: PriceBounds = (None, None),
    bins: Mapping[str, Bins] = ODDS_BINS,
) -> DataFrame:
    """Find the best odds bands, then compare profit with and without the worst leagues.

    Writes ``best_bands``, ``league_profits``, ``league_votes`` and the returned ``bin_profits``.
    """
    outputs = Outputs(spark, output_dir)
    with temporary_steps(spark):
        matches = materialize(
            load_clean_matches(spark, input_dir, *_RESULT_COLUMNS, *PRICES)
        )
        bets = _get_bets_in_odds_range(matches, price_bounds)

        # Collect only one band per market and a few leagues, to parameterize the next step.
        best_bands_df = outputs.save(
            "best_bands", bands.best_odds_range(bets, share=run_share)
        )
        best_bands = {
            row.market: (row.band_low, row.band_high) for row in best_bands_df.collect()
        }
        profits = outputs.save(
            "league_profits", bands.league_band_profit(bets, best_bands)
        )
        votes = outputs.save("league_votes", bands.worst_league_votes(profits))
        worst_leagues = votes.filter(col("vote_rank") <= leagues_to_exclude)
        excluded_leagues = sorted(row.league for row in worst_leagues.collect())

        band = bands.get_market_band(col("market"), best_bands)
        metadata_columns = {
            "band_low": band[0],
            "band_high": band[1],
            "excluded_leagues": lit("|".join(excluded_leagues)),
        }
        bin_profits = markets.scoped_bin_profit(
            matches, bins, {"all": [], "filtered": excluded_leagues}
        )
        return outputs.save(
            "bin_profits",
            bin_profits.withColumns(metadata_columns),
            partition_by=["scope_name"],
        )


def backtest_odds_bands(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_percents: Sequence[int] = (20, 100),
    market_names: Sequence[str] = RESULT_MARKETS,
    price_bounds: PriceBounds = (None, None),
    price_bands: Bands | None = None,
    leagues_to_exclude: int = 3,
) -> DataFrame:
    """Run a walk-forward backtest, selecting odds bands and excluded leagues from prior seasons.

    If provided, ``price_bands`` overrides the band search. Writes ``chosen_bands`` and the returned
    ``band_backtest``.
    """
    outputs = Outputs(spark, output_dir)
    with temporary_steps(spark):
        matches = materialize(
            load_clean_matches(spark, input_dir, *_RESULT_COLUMNS, *PRICES)
        )
        bets = _get_bets_in_odds_range(matches, price_bounds, market_names)
        seasons = selection.list_seasons(matches)
        chosen_bands = backtests.choose_bands(
            bets,
            seasons[1:],
            market_names,
            run_percents,
            leagues_to_exclude,
            price_bands,
        )
        chosen_bands = outputs.save("chosen_bands", chosen_bands)
        return outputs.save(
            "band_backtest", backtests.backtest_bands(bets, chosen_bands)
        )


def backtest_betting_slips(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    threshold: float = 0.7,
    slip_sizes: Sequence[int] = (1, 2, 3),
    tax_rate: Fraction = STAKE_TAX_RATE,
) -> DataFrame:
    """Combine each day's high-confidence picks into slips and track after-tax profit per season.

    A pick requires a predicted goal margin of ``threshold``. Writes every slip to
    ``betting_slips``, the returned daily balances to ``slip_days``, and each season's total profit
    and maximum drawdown to ``slip_seasons``.
    """
    outputs = Outputs(spark, output_dir)
    with temporary_steps(spark):
        forecasts = read_table(spark, input_dir, "goal_forecasts")
        picks = evaluation.priced_picks(forecasts, load_clean_matches(spark, input_dir))
        slips = backtests.build_betting_slips(
            picks, threshold, slip_sizes, Fraction(str(tax_rate))
        )
        slips = outputs.save("betting_slips", slips)
    daily_balances = outputs.save("slip_days", backtests.daily_balances(slips))
    outputs.table("slip_seasons").replace(backtests.season_balances(daily_balances))
    return daily_balances


def find_value_bets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tax_rate: Fraction = STAKE_TAX_RATE,
    forecasts_dir: str | None = None,
) -> DataFrame:
    """Price result and totals bets from forecasts and settle those with positive expected value.

    Reads ``goal_forecasts`` from ``forecasts_dir`` (e.g. the output directory of
    ``train_and_compare_goal_models``), defaulting to ``input_dir``. Writes the returned bets to
    ``value_bets``, and their expected and actual profit to ``value_bet_profit``.
    """
    outputs = Outputs(spark, output_dir)
    with temporary_steps(spark):
        forecasts = read_table(spark, forecasts_dir or input_dir, "goal_forecasts")
        goal_rates = value_bets.compute_goal_rates(forecasts)
        matches = load_clean_matches(spark, input_dir)
        priced_bets = value_bets.price_bets(
            goal_rates, matches, Fraction(str(tax_rate))
        )
        selected_bets = outputs.save(
            "value_bets", priced_bets.filter("expected_return > 1")
        )
    outputs.table("value_bet_profit").replace(
        value_bets.build_profit_report(selected_bets)
    )
    return selected_bets.drop("season")
