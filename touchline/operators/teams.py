"""Reshaping between one row per match and one row per team and match.

Team-level rows give home and away matches the same schema, so history logic is written once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit

from touchline.schema import SIDES

MATCH_ORDER = ("kickoff", "match_id")


def own(template: str) -> Column:
    """Return the team's own value of a per-side column such as ``goals_{}``."""
    return expr(f"if(side = 1, {template.format(1)}, {template.format(2)})")


def opponents(template: str) -> Column:
    """Return the opponent's value of a per-side column."""
    return expr(f"if(side = 1, {template.format(2)}, {template.format(1)})")


def explode_sides(matches: DataFrame) -> DataFrame:
    """Explode each match into two rows, with ``side`` 1 and 2."""
    return matches.withColumn("side", explode(lit(list(SIDES))))


def to_team_matches(matches: DataFrame, **columns: Column) -> DataFrame:
    """Return two rows per match, with ``team``, ``scored``, ``conceded`` and extra ``columns``."""
    columns = {
        "team": own("team_{}"),
        "scored": own("goals_{}"),
        "conceded": opponents("goals_{}"),
        **columns,
    }
    return explode_sides(matches).select(
        "match_id",
        "side",
        "season",
        "league",
        "kickoff",
        *(value.alias(name) for name, value in columns.items()),
    )


def result_indicators() -> dict[str, Column]:
    """Return 0/1 ``wins``, ``draws`` and ``losses`` indicators for a ``to_team_matches`` row."""
    comparisons = {"wins": ">", "draws": "=", "losses": "<"}
    return {
        name: expr(f"int(scored {op} conceded)") for name, op in comparisons.items()
    }


def pivot_sides(
    sides: DataFrame, columns: Sequence[str], shared: Sequence[str] = ()
) -> DataFrame:
    """Pivot to one row per match, with ``<column>_team_N`` per side and the ``shared`` columns.

    A side may span several rows, each populating a subset of the columns.
    """
    pivot_exprs = (
        expr(f"first({name}, true) FILTER (WHERE side = {side}) AS {name}_team_{side}")
        for side in SIDES
        for name in columns
    )
    # A match's rows rarely share a partition, so map-side partial aggregation would not help.
    sides = sides.select("match_id", "side", *shared, *columns).repartition("match_id")
    return sides.groupBy("match_id", *shared).agg(*pivot_exprs)
