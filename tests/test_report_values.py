"""Report values on a handful of matches and events, worked out by hand.

All names, scores and dates are made up for the tests.
"""

from __future__ import annotations

import pytest
from varzea.operators.relational import spread_lookup
from varzea.plans import event_reports, match_reports

FINISHED = "Match Finished"


@pytest.fixture(scope="module")
def matches(spark):
    rows = [
        (1, 71, 2020, 10, 20, 3, 1, 0, 1, FINISHED),
        (2, 71, 2020, 20, 10, 0, 0, 0, 0, FINISHED),
        (3, 71, 2020, 30, 10, 0, 4, 0, 2, FINISHED),
        (4, 71, 2020, 20, 30, None, None, None, None, "Match Postponed"),
        (5, 71, 2021, 10, 20, 1, 3, 0, 0, FINISHED),
    ]
    columns = (
        "match_id long, tournament_id long, match_season_year int, home_team_id long, away_team_id long, home_team_goals int, "
        "away_team_goals int, home_team_halftime_goals int, away_team_halftime_goals int, match_status string"
    )
    return spark.createDataFrame(rows, columns).selectExpr(
        "*", f"match_status = '{FINISHED}' as is_finished", "timestamp'2020-05-01' + make_interval(0, 0, 0, int(match_id)) as match_date"
    )


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        (1, 1, 20, "7", None, 10, "Goal", "Normal Goal", 1),
        (2, 1, 10, "8", "9", 50, "goal ", "Penalty", 1),
        (3, 1, 10, "8", None, 60, "Goal", "Missed Penalty", 1),
        (4, 1, 10, "8", "9", 70, "Goal", "Normal Goal", 2),
        (5, 1, 20, None, None, 88, "Goal", "Own Goal", 8),
        (6, 99, 10, "8", None, 5, "Goal", "Normal Goal", 1),
        (7, 1, 10, "8", None, 71, "Var", "Goal cancelled", 10),
    ]
    columns = (
        "event_sk long, match_src_id long, team_id long, player_id string, assist_player_id string, minute int, "
        "event_type string, event_detail string, day int"
    )
    return spark.createDataFrame(rows, columns).selectExpr(
        "*", "minute as match_minute_abs", "timestamp'2020-06-01' + make_interval(0, 0, 0, day - 1) as ingestion_date"
    )


def _rows(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


def test_comebacks_margins_and_clean_sheets(matches):
    assert _rows(match_reports.build_comeback_wins(matches), "match_id", "team_id", "goals_for", "goals_against") == [(1, 10, 3, 1)]
    margins = match_reports.build_biggest_margins(matches, k=2)
    assert _rows(margins, "match_season_year", "match_id", "margin", "rank") == [(2020, 1, 2, 2), (2020, 3, 4, 1), (2021, 5, 2, 1)]
    sheets = match_reports.build_clean_sheets(matches).where("match_season_year = 2020")
    assert _rows(sheets, "team_id", "played", "clean_sheets", "failed_to_score") == [(10, 3, 2, 1), (20, 2, 1, 1), (30, 1, 0, 1)]


def test_halftime_matrix_counts_scored_matches_only(matches):
    assert _rows(match_reports.build_halftime_fulltime_matrix(matches), "matches", "share") == [(1, 0.25)] * 4


def test_penalties_reviews_and_minute_bands(events, matches):
    penalties = event_reports.build_penalty_outcomes(events, matches)
    assert _rows(penalties, "match_season_year", "scored", "missed", "conversion") == [(2020, 1, 1, 0.5)]
    assert _rows(event_reports.build_var_decisions(events, matches), "event_detail", "decisions", "matches") == [("Goal cancelled", 1, 1)]
    assert _rows(event_reports.build_goals_by_minute_band(events, matches), "goals", "share") == [(1, 0.25)] * 4


def test_orphan_and_late_events(events, matches):
    assert _rows(event_reports.build_orphan_events(events, matches), "event_sk") == [(6,)]
    # Exactly seven days after the first load is not late yet.
    assert _rows(event_reports.build_late_events(events), "event_sk", "days_late") == [(7, 9)]


def test_event_names_never_repeat_events(spark, events, matches):
    players = spark.createDataFrame([(8, "Ana"), (8, "Ana B."), (9, "Bia"), (None, "Nobody")], "player_id long, player_name string")
    teams = spark.createDataFrame([(10, "Reds"), (10, "Reds")], "team_id long, team_name string")
    named = event_reports.build_event_star_join(events, matches, players, teams).fillna("-")
    assert _rows(named, "event_sk", "team_name", "player_name", "assist_name") == [
        (1, "-", "-", "-"), (2, "Reds", "Ana B.", "Bia"), (3, "Reds", "Ana B.", "-"), (4, "Reds", "Ana B.", "Bia"),
        (5, "-", "-", "-"), (6, "Reds", "Ana B.", "-"), (7, "Reds", "Ana B.", "-"),
    ]


def test_spread_lookup_equals_left_join_on_uneven_keys(spark):
    rows = spark.range(3000).selectExpr("id", "case when id % 3 = 0 then null when id % 3 = 1 then 'hot' else string(id) end as k")
    lookup = spark.createDataFrame([("hot", 1), ("2", 2), ("unused", 3)], "k string, v int")
    assert _rows(spread_lookup(rows, lookup, "k", "id").fillna(0), "id", "v") == _rows(rows.join(lookup, "k", "left").fillna(0), "id", "v")
