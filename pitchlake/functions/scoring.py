"""Points and the share of available points, as the league tables count them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# League scoring: a win, a draw, anything else (loss or unplayed).
WIN_POINTS = 3
DRAW_POINTS = 1


def side_points(goals_for: Column, goals_against: Column) -> Column:
    """3 for a win, 1 for a draw, 0 otherwise, also when a score is NULL."""
    return (
        F.when(goals_for > goals_against, WIN_POINTS)
        .when(goals_for == goals_against, DRAW_POINTS)
        .otherwise(0)
    )


def points_pct(points: Column, games: Column) -> Column:
    """``round(points / (games * 3) * 100, 2)``, halves rounded away from zero.

    The order of operations is kept as written: an exact rational formula
    rounds differently on a few (points, games) pairs.
    """
    return F.round(points / (games * WIN_POINTS) * 100, 2)
