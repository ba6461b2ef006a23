"""Actual and predicted match outcomes: 1 for a home win, 0 for a draw, 2 for an away win."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from touchline.schema import AWAY_WIN, DRAW, HOME_WIN

POINTS_PER_WIN = 3
POINTS_PER_DRAW = 1
# The predicted goal difference must exceed this margin for a side to be labelled the winner.
DRAW_MARGIN = 0.4


def match_outcome(goals_1: Column, goals_2: Column) -> Column:
    """Return the outcome for a score, or null if either goal count is null."""
    return (
        when(goals_1 > goals_2, HOME_WIN)
        .when(goals_1 < goals_2, AWAY_WIN)
        .when(goals_1 == goals_2, DRAW)
    )


def margin_label(
    pred_1: Column, pred_2: Column, margin: Column | float = DRAW_MARGIN
) -> Column:
    """Return the outcome for predicted goals, treating a lead of at most ``margin`` as a draw."""
    return (
        when(pred_1 > pred_2 + margin, HOME_WIN)
        .when(pred_1 + margin < pred_2, AWAY_WIN)
        .otherwise(DRAW)
    )


def picked_side(pred_1: Column, pred_2: Column) -> Column:
    """Return the side to back when draws are excluded; ties go to the away side."""
    return when(pred_1 > pred_2, HOME_WIN).otherwise(AWAY_WIN)


def league_points(wins: Column, draws: Column) -> Column:
    return wins * POINTS_PER_WIN + draws * POINTS_PER_DRAW
