"""Unpivot matches into one row per side.

A match row becomes a home side and an away side with the goals swapped, in a
single pass (``inline`` of a two-element array) instead of a ``UNION ALL`` that
would scan the matches twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varzea.functions.outcomes import outcome_letter, outcome_points


def match_sides(
    matches: DataFrame,
    keep: Sequence[str] = (),
    home_team: str = "home_team_id",
    away_team: str = "away_team_id",
    home_goals: str = "home_team_goals",
    away_goals: str = "away_team_goals",
    with_halftime: bool = False,
) -> DataFrame:
    """Two rows per match: ``keep`` columns plus ``side`` (``home``/``away``),
    ``team``, ``opponent``, ``goals_for``, ``goals_against``, ``points`` and
    ``result`` (``V``/``E``/``D``; NULL goals give a loss)."""

    def side(name: str, team: str, opp: str, gf: str, ga: str, hf: str, ha: str):
        fields = [
            F.lit(name).alias("side"),
            F.col(team).alias("team"),
            F.col(opp).alias("opponent"),
            F.col(gf).alias("goals_for"),
            F.col(ga).alias("goals_against"),
        ]
        if with_halftime:
            fields += [F.col(hf).alias("halftime_for"), F.col(ha).alias("halftime_against")]
        return F.struct(*fields)

    home = side("home", home_team, away_team, home_goals, away_goals,
                "home_team_halftime_goals", "away_team_halftime_goals")
    away = side("away", away_team, home_team, away_goals, home_goals,
                "away_team_halftime_goals", "home_team_halftime_goals")
    out = matches.select(*keep, F.inline(F.array(home, away)))
    return out.withColumn("points", outcome_points(F.col("goals_for"), F.col("goals_against"))).withColumn(
        "result", outcome_letter(F.col("goals_for"), F.col("goals_against"))
    )
