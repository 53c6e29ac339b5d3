"""Counting the matches of each player and team."""

from __future__ import annotations

from varzea.plans.common import current_events, current_matches
from varzea.plans.event_reports import build_player_team_spells
from varzea.sources.feeds import Feeds


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spells_are_counted_per_match_first(spark, tiny):
    f = Feeds(spark, tiny)
    spells = build_player_team_spells(current_events(f.eventos), current_matches(f.partidas))
    assert "distinct" not in plan(spells)
    assert not spells.isEmpty() and spells.where("matches > events OR matches < 1").isEmpty()
