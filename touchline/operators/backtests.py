"""Walk-forward backtests of betting strategies across seasons."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    every,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    unix_seconds,
    when,
)

from touchline.functions.expressions import collection_literal, rounded_quotient
from touchline.functions.odds import STAKE_CENTS
from touchline.operators import bands
from touchline.operators.groups import lookup, top_n_per_group
from touchline.operators.ordered import OrderedGroups
from touchline.scratch import materialize
from touchline.sources.literals import create_literal_df

_STRATEGY_KEYS = ("season", "run_percent")
_CHOICE_KEYS = (*_STRATEGY_KEYS, "market")
_LEDGER_KEYS = ("model_name", "slip_size", "season")


def _filter_in_band(bets: DataFrame, selected_bands: DataFrame) -> DataFrame:
    with_bands = lookup(bets, selected_bands, ["season", "market"], "inner")
    return with_bands.filter("odds BETWEEN band_low AND band_high")


def _search_best_bands(past_bets: DataFrame, run_percents: Sequence[int]) -> DataFrame:
    shares = [Fraction(percent, 100) for percent in run_percents]
    best_bands = bands.best_odds_ranges(past_bets, ["season", "market"], shares)
    percent = get(collection_literal(list(run_percents), "array<int>"), "share_no")
    return best_bands.withColumn("run_percent", percent)


def _evaluate_fixed_bands(
    past_totals: DataFrame, grid: DataFrame, fixed_bands: bands.Bands
) -> DataFrame:
    band = bands.get_market_band(col("market"), fixed_bands)
    with_bands = grid.withColumns({"band_low": band[0], "band_high": band[1]})
    profits = bands.profit_by(
        _filter_in_band(past_totals, with_bands), _CHOICE_KEYS, "bets"
    )
    return with_bands.join(profits, list(_CHOICE_KEYS), "left")


def choose_bands(
    bets: DataFrame,
    seasons: Sequence[str],
    markets: Sequence[str],
    run_percents: Sequence[int],
    leagues_to_exclude: int,
    fixed_bands: bands.Bands | None = None,
) -> DataFrame:
    """Select an odds band per season, run percentage and market using only earlier seasons.

    Uses ``fixed_bands`` if provided, otherwise the most profitable band. The ``excluded`` column
    lists the worst-performing leagues to skip.
    """
    later_seasons = F.filter(
        collection_literal(list(seasons), "array<string>"), lambda x: x > col("season")
    )
    past_bets = bets.withColumn("season", explode(later_seasons))
    # Only the band search needs individual bets. Pre-aggregate per season for the other steps.
    by_odds = bets.groupBy("season", "market", "league", "odds")
    totals = by_odds.agg(
        count("*").alias("bets"), F.sum("profit_cents").alias("profit_cents")
    )
    past_totals = materialize(totals).withColumn("season", explode(later_seasons))
    grid = create_literal_df(
        bets.sparkSession,
        product(seasons, run_percents, markets),
        "season string, run_percent int, market string",
    )
    if fixed_bands:
        selected_bands = _evaluate_fixed_bands(past_totals, grid, fixed_bands)
    else:
        selected_bands = _search_best_bands(past_bets, run_percents)
    selected_bands = materialize(
        selected_bands.selectExpr(
            *_CHOICE_KEYS, "band_low", "band_high", "mean_profit AS past_mean_profit"
        )
    )
    league_profits = bands.profit_by(
        _filter_in_band(past_totals, selected_bands), [*_CHOICE_KEYS, "league"], "bets"
    )
    excluded_leagues = (
        bands.worst_league_votes(league_profits, keys=_STRATEGY_KEYS)
        .filter(col("vote_rank") <= leagues_to_exclude)
        .groupBy(*_STRATEGY_KEYS)
        .agg(sort_array(collect_list("league")).alias("excluded"))
    )
    past_bet_counts = past_totals.groupBy("season", "market").agg(
        F.sum("bets").alias("past_bets")
    )
    return (
        grid.join(past_bet_counts, ["season", "market"], "left")
        .join(selected_bands, list(_CHOICE_KEYS), "left")
        .join(excluded_leagues, list(_STRATEGY_KEYS), "left")
        .withColumn("excluded", coalesce("excluded", array()))
        .fillna({"past_bets": 0})
    )


def backtest_bands(bets: DataFrame, selected_bands: DataFrame) -> DataFrame:
    """Evaluate each ``choose_bands`` row on its season, with and without league exclusions."""
    agg_exprs = {}
    for prefix, condition in (
        ("", "true"),
        ("filtered_", "NOT array_contains(excluded, league)"),
    ):
        agg_exprs[f"{prefix}bets"] = f"count_if({condition})"
        agg_exprs[f"{prefix}wins"] = f"count_if({condition} AND won)"
        agg_exprs[f"{prefix or 'total_'}profit"] = (
            f"sum(if({condition}, profit_cents, 0)) / {STAKE_CENTS}"
        )
    grouped_bets = _filter_in_band(bets, selected_bands).groupBy(*_CHOICE_KEYS)
    metrics = grouped_bets.agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )
    strategies = selected_bands.withColumn(
        "excluded_leagues", array_join("excluded", "|")
    ).drop("excluded")
    return strategies.join(metrics, list(_CHOICE_KEYS), "left").fillna(
        0, list(agg_exprs)
    )


def _utc_day(timestamp_col: str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp_col) / 86_400).cast("int"))


def build_betting_slips(
    picks: DataFrame, threshold: float, slip_sizes: Sequence[int], tax_rate: Fraction
) -> DataFrame:
    """Batch each model's daily ``priced_picks`` into slips in descending order of confidence.

    Incomplete slips are dropped. A slip costs one stake and, if all its bets win, pays the
    after-tax stake multiplied by the product of their odds.
    """
    confident_picks = picks.withColumn(
        "doubt", -F.abs(col("pred_1") - col("pred_2"))
    ).filter(col("doubt") <= -threshold)
    bets = top_n_per_group(
        confident_picks,
        ["model_name", "match_id"],
        ["doubt", F.expr("pred_1 <= pred_2")],
        1,
    )
    bets = materialize(bets.withColumn("match_day", _utc_day("kickoff")))
    daily_groups = OrderedGroups.of(
        bets, ["model_name", "season", "match_day"], ["doubt", "match_id"]
    )

    net_numerator, net_denominator = (1 - tax_rate).as_integer_ratio()
    slip_specs = collection_literal(
        [
            {"slip_size": size, "divisor": net_denominator * 100 ** (size - 1)}
            for size in slip_sizes
        ],
        "array<struct<slip_size: int, divisor: decimal(38, 0)>>",
    )
    scaled_payout = aggregate(
        "bets.cents", lit(net_numerator).cast("decimal(38, 0)"), lambda acc, x: acc * x
    )
    payout = when(
        col("won"), rounded_quotient(scaled_payout, col("divisor"))
    ).otherwise(0)
    return (
        daily_groups.numbered("place")
        .rows.select("*", inline(slip_specs))
        .groupBy(
            *_LEDGER_KEYS,
            "match_day",
            F.expr("(place - 1) div slip_size + 1 AS slip_no"),
            "divisor",
        )
        .agg(
            sort_array(collect_list(struct("place", "match_id", "cents"))).alias(
                "bets"
            ),
            every("won").alias("won"),
        )
        .filter("size(bets) = slip_size")
        .withColumns({"match_ids": col("bets.match_id"), "payout_cents": payout})
        .drop("divisor", "bets")
    )


def daily_balances(slips: DataFrame) -> DataFrame:
    """Compute the profit, running season balance and drawdown for each day with slips."""
    season_window = Window.partitionBy(*_LEDGER_KEYS).orderBy("match_day")
    peak = greatest(F.max("balance").over(season_window), lit(0))
    return (
        slips.groupBy(*_LEDGER_KEYS, "match_day")
        .agg(
            count("*").alias("slips"),
            count_if("won").alias("slips_won"),
            F.sum(col("payout_cents") - STAKE_CENTS).alias("profit"),
        )
        .withColumn("balance", F.sum("profit").over(season_window))
        .withColumn("drawdown", peak - col("balance"))
        .withColumns(
            {
                name: col(name) / STAKE_CENTS
                for name in ("profit", "balance", "drawdown")
            }
        )
    )


def season_balances(balances: DataFrame) -> DataFrame:
    """Aggregate ``daily_balances`` into total profit and maximum drawdown per season."""
    return balances.groupBy(*_LEDGER_KEYS).agg(
        max_by("balance", "match_day").alias("total_profit"),
        F.max("drawdown").alias("greatest_drawdown"),
    )
