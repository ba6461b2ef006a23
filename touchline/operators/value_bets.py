"""Bet pricing from goal forecasts, treating each side's goals as an independent Poisson count."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    rint,
    struct,
    transform,
)

from touchline.functions.expressions import (
    pushdown_barrier,
    collection_literal,
    rounded_quotient,
)
from touchline.functions.odds import STAKE_CENTS, profit_cents
from touchline.operators.groups import skew_join
from touchline.operators.markets import all_bets
from touchline.schema import SIDES, both_sides
from touchline.scratch import materialize

# Forecasts above this many goals are treated as invalid.
MAX_FORECAST_GOALS = 20

# Goal count at which the distribution is truncated; the tail probability is below 1e-20.
_MAX_GOALS_EXPR = "int(rate_1 + rate_2 + 10 * sqrt(rate_1 + rate_2) + 16)"
_FACTORIALS = [
    float(math.factorial(goals)) for goals in range(6 * MAX_FORECAST_GOALS + 1)
]
# P(win) is the sum over k of P(k goals) * P(opponent scores < k); `fewer_*` accumulates the latter.
_OUTCOME_PROBABILITIES_EXPR = """aggregate(
    arrays_zip(home, away),
    named_struct('home', 0D, 'draw', 0D, 'away', 0D, 'fewer_home', 0D, 'fewer_away', 0D),
    (sum, goals) -> named_struct(
        'home', sum.home + goals.home * sum.fewer_away,
        'draw', sum.draw + goals.home * goals.away,
        'away', sum.away + goals.away * sum.fewer_home,
        'fewer_home', sum.fewer_home + goals.home,
        'fewer_away', sum.fewer_away + goals.away))"""
_WIN_PROBABILITY_EXPR = """CASE WHEN line_value IS NULL THEN
        if(contains(market, '1'), chances.outcome.home, 0)
        + if(contains(market, 'x'), chances.outcome.draw, 0)
        + if(contains(market, '2'), chances.outcome.away, 0)
    ELSE aggregate(
        filter(chances.total, (_, n) -> if(market = 'above', n > line_value, n < line_value)),
        0D, (sum, chance) -> sum + chance)
    END"""


def compute_goal_rates(forecasts: DataFrame) -> DataFrame:
    """Average the forecasts per model and match as ``rate_N``, clipping negative forecasts to 0."""
    valid_forecasts = forecasts.filter(
        f"pred_1 <= {MAX_FORECAST_GOALS} AND pred_2 <= {MAX_FORECAST_GOALS}"
    )
    rates = (expr(f"avg(greatest(pred_{side}, 0)) AS rate_{side}") for side in SIDES)
    return valid_forecasts.groupBy("model_name", "match_id").agg(*rates)


def _poisson_pmf(rate: Column) -> Column:
    """Return an array of Poisson probabilities indexed by goal count, starting at 0."""
    factorials = F.slice(
        collection_literal(_FACTORIALS, "array<double>"), 1, expr(_MAX_GOALS_EXPR) + 1
    )
    return transform(
        factorials, lambda factorial, k: F.pow(rate, k) * exp(-rate) / factorial
    )


def price_bets(rates: DataFrame, matches: DataFrame, tax_rate: Fraction) -> DataFrame:
    """Price and settle every result and totals bet per model and match in ``compute_goal_rates``.

    ``expected_return`` is the expected after-tax payout of a unit stake. ``profit`` is the actual
    profit, with the payout rounded half up to cents. A bet that lands exactly on its line loses.
    """
    home_rate, away_rate = map(col, both_sides("rate"))
    outcome_probs = expr(_OUTCOME_PROBABILITIES_EXPR)
    total_goals_pmf = _poisson_pmf(home_rate + away_rate)
    probabilities = struct(
        outcome_probs.alias("outcome"), total_goals_pmf.alias("total")
    )
    forecasts = (
        skew_join(materialize(rates), matches, ["match_id"], "inner")
        .withColumns({"home": _poisson_pmf(home_rate), "away": _poisson_pmf(away_rate)})
        .withColumn("chances", pushdown_barrier(probabilities))
    )
    net_numerator, net_denominator = (1 - tax_rate).as_integer_ratio()
    payout = rounded_quotient(
        col("cents").cast("decimal(38, 0)") * net_numerator, lit(net_denominator)
    )
    return (
        all_bets(forecasts, keep=["model_name", *both_sides("rate"), "chances"])
        .filter("NOT startswith(market, 'handicap')")
        .withColumn("win_probability", pushdown_barrier(expr(_WIN_PROBABILITY_EXPR)))
        .select(
            *(
                "model_name",
                "match_id",
                "season",
                "market",
                "line_value",
                *both_sides("rate"),
            ),
            "odds",
            "win_probability",
            (
                net_numerator / net_denominator * col("odds") * col("win_probability")
            ).alias("expected_return"),
            "won",
            (profit_cents(col("won"), payout) / STAKE_CENTS).alias("profit"),
        )
    )


def build_profit_report(bets: DataFrame) -> DataFrame:
    """Aggregate expected and actual profit from ``price_bets`` per model, season and market."""
    return bets.groupBy("model_name", "season", "market").agg(
        count("*").alias("bets"),
        count_if("won").alias("wins"),
        F.sum(col("expected_return") - 1).alias("expected_profit"),
        (F.sum(rint(col("profit") * STAKE_CENTS)) / STAKE_CENTS).alias("actual_profit"),
    )
