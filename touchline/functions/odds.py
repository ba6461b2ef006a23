"""Column expressions for decimal odds and bet settlement.

Money is represented in whole cents, so that sums, bin edges and rounding are exact and don't depend
on aggregation order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat,
    floor,
    greatest,
    lit,
    nanvl,
    regexp_replace,
    rint,
    substring,
    try_divide,
    when,
)

from touchline.functions.expressions import count_where
from touchline.functions.text import NUMBER, first_capture
from touchline.schema import DRAW

STAKE_CENTS = 100

# Matches a totals or handicap cell name: market, line and, where applicable, side.
_CELL_NAME = (
    rf"\Abet_(?:above_(?!.*_2)|below_(?!.*_1)|handicap(?=.*_))({NUMBER})(?:_[12])?\z"
)
# The site encodes a handicap of 0 as a single dash.
_LEVEL_HANDICAPS = ("bet_handicap-_1", "bet_handicap-_2")


def is_offered(price: Column) -> Column:
    """Return whether a price is available; the site uses 0 or -1 for unavailable prices."""
    return nanvl(price, lit(0)) > 0


def offered_price(price: Column) -> Column:
    """Round the price half up to cents; return null unless the result is at least one cent."""
    # `round` is slow because it converts via strings, and nearly all prices are whole cents already.
    rounded = when(rint(price * 100) / 100 == price, price).otherwise(F.round(price, 2))
    return when(nanvl(price, lit(0)) >= 0.005, rounded)


def to_cents(price: Column) -> Column:
    return rint(price * 100).try_cast("bigint")


def implied_probability(price: Column) -> Column:
    """Return the break-even probability of a price. The bookmaker's margin is not removed."""
    return try_divide(lit(1.0), price)


def _price_from_cents(dividend: Column, divisor: Column) -> Column:
    """Convert an integer ratio in cents to a price, dividing once so exact half cents round up."""
    return floor((dividend * 2 + divisor) / when(divisor > 0, divisor * 2)) / 100


def pair_price(first: Column, second: Column) -> Column:
    """Derive a double-chance price by summing the implied probabilities of two single prices."""
    a, b = (rint(price * 100) for price in (first, second))
    return _price_from_cents(a * b, a + b)


def single_price(covering: Column, also_covering: Column, opposing: Column) -> Column:
    """Derive a single outcome's price from the three double-chance prices.

    The two covering probabilities count the outcome twice, and subtracting the opposing one cancels
    the other outcomes. Returns null if the resulting probability is not positive.
    """
    a, b, c = (rint(price * 100) for price in (covering, also_covering, opposing))
    return _price_from_cents(a * b * c * 2, (a + b) * c - a * b)


def odds_bin(cents: Column, low: int, high: int, step: int) -> Column:
    """Return the index of the price's right-closed bin; the first bin includes ``low``."""
    bin_index = greatest(ceil((cents - low) / step) - 1, lit(0))
    return when(cents.between(low, high), bin_index).cast("int")


def result_bet_won(market: Column, winner: Column) -> Column:
    """Return whether a market such as ``1`` or ``x2`` covers the outcome."""
    return market.contains(when(winner == DRAW, "x").otherwise(winner.cast("string")))


def line_bet_edge(
    market: Column,
    line: Column,
    goals_1: Column,
    goals_2: Column,
    reverse_away_line: bool = False,
) -> Column:
    """Return a totals or handicap bet's goal margin against its line; the bet wins if positive.

    A handicap row stores one line for both sides. By default it is added to whichever side is
    backed; with ``reverse_away_line`` it applies to the home side and is negated for the away side.
    """
    total_goals = goals_1.cast("double") + goals_2
    home_lead = goals_1.cast("double") - goals_2
    return (
        when(market == "above", total_goals - line)
        .when(market == "below", line - total_goals)
        .when(market == "handicap_1", home_lead + line)
        .when(
            market == "handicap_2", (-line if reverse_away_line else line) - home_lead
        )
    )


def profit_cents(won: Column, cents: Column) -> Column:
    """Return the profit on a unit stake, in cents."""
    return when(won, cents - STAKE_CENTS).otherwise(-STAKE_CENTS)


def cell_market(cell_name: Column) -> Column:
    """Extract ``above``, ``below``, ``handicap_1`` or ``handicap_2`` from a valid cell name."""
    handicap = concat(lit("handicap"), substring(cell_name, -2, 2))
    return when(cell_name.startswith("bet_handicap"), handicap).otherwise(
        substring(cell_name, 5, 5)
    )


def cell_line(cell_name: Column) -> Column:
    """Parse the line from a cell name, or return null if invalid. Adding 0 normalizes -0 to 0."""
    line = first_capture(cell_name, _CELL_NAME).cast("double") + 0.0
    return coalesce(line, when(cell_name.isin(*_LEVEL_HANDICAPS), 0.0))


def repair_handicap_name(cell_name: Column | str) -> Column:
    """Give ``bet_handicap-_1`` its missing line, 0."""
    return regexp_replace(cell_name, r"\Abet_handicap-_", "bet_handicap-0_")


def count_offers(cells: Column | str, prefix: str) -> Column:
    """Count the market cells with this name prefix that have an available price."""
    return count_where(
        cells,
        lambda cell: cell["cell_name"].startswith(prefix) & is_offered(cell["odds"]),
    )


def count_filled_cells(cells: Column | str, prefix: str) -> Column:
    """Count the populated market cells with this name prefix, including unavailable prices."""
    return count_where(
        cells,
        lambda cell: cell["cell_name"].startswith(prefix)
        & nanvl(cell["odds"], lit(None)).isNotNull(),
    )
