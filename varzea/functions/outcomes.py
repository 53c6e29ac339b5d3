"""Match outcomes seen from one side.

A side wins (``V``, 3 points) when it scored more, draws (``E``, 1 point) on
equal goals and otherwise loses (``D``, 0 points).  "Otherwise" includes an
unplayed match whose goals are NULL: the league table counts it as played and
lost by both sides, which is the warehouse's documented rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result letters of the league table's form string: win, draw, loss.
WIN, DRAW, LOSS = "V", "E", "D"


def outcome_points(goals_for: Column, goals_against: Column) -> Column:
    """3, 1 or 0 points; NULL goals give 0."""
    return (
        F.when(goals_for > goals_against, F.lit(3))
        .when(goals_for == goals_against, F.lit(1))
        .otherwise(F.lit(0))
    )


def outcome_letter(goals_for: Column, goals_against: Column) -> Column:
    """``V``, ``E`` or ``D``; NULL goals give ``D``."""
    return (
        F.when(goals_for > goals_against, F.lit(WIN))
        .when(goals_for == goals_against, F.lit(DRAW))
        .otherwise(F.lit(LOSS))
    )


def result_letter(home: Column, away: Column) -> Column:
    """``H`` home ahead, ``D`` level, ``A`` away ahead; NULL when a count is NULL."""
    return F.when(home > away, F.lit("H")).when(home == away, F.lit("D")).when(home < away, F.lit("A"))


def both_scored(home: Column, away: Column) -> Column:
    """True when the match has both goal counts, i.e. was played."""
    return home.isNotNull() & away.isNotNull()
