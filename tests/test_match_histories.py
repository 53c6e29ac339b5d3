"""Features before kick-off, restated tables, dataset extracts and seasons that are not known."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from varzea.plans import event_reports, match_reports
from varzea.plans.common import current_matches
from varzea.plans.extracts import dev_dataset_extract
from varzea.plans.match_features import build_prematch_features
from varzea.plans.restatements import build_standings_restatement

MATCH = (
    "match_id long, tournament_id long, match_season_year int, home_team_id long, away_team_id long, home_team_goals int, "
    "away_team_goals int, match_date timestamp, ingestion_date timestamp"
)
START = dt.datetime(2023, 1, 1)


def season(seed: int, count: int) -> list[tuple]:
    """Made-up matches with missing teams, scores and dates, shared kick-offs, corrections and a team that meets itself."""
    pick = random.Random(seed)
    rows = []
    for i in range(count):
        teams = [pick.choice([1, 2, 3, 4, None] if pick.random() < 0.2 else [1, 2, 3, 4]) for _ in range(2)]
        goals = [pick.choice([0, 1, 2, 3, None] if pick.random() < 0.2 else [0, 1, 2]) for _ in range(2)]
        kick_off = None if pick.random() < 0.05 else START + dt.timedelta(hours=17 * pick.randrange(count // 2))
        loaded = None if pick.random() < 0.05 else START + dt.timedelta(days=pick.randrange(10))
        rows.append((i, pick.choice([71, 72]), pick.choice([2023, 2023, None]), *teams, *goals, kick_off, loaded))
        if pick.random() < 0.2 and loaded:
            rows.append((*rows[-1][:5], 3, 0, kick_off, loaded + dt.timedelta(days=5)))
    return rows


@pytest.fixture(scope="module")
def partidas(spark):
    return spark.createDataFrame(season(4, 150), MATCH)


def test_features_hold_only_what_was_known_before_kick_off(partidas):
    matches = [r for r in current_matches(partidas).collect() if r.match_date]

    def history(team, kick_off):
        held = []
        for r in sorted(matches, key=lambda r: (r.match_date, r.match_id)):
            sides = [(r.home_team_id, r.home_team_goals, r.away_team_goals), (r.away_team_id, r.away_team_goals, r.home_team_goals)]
            mine = [s for s in sides if s[0] == team]
            if team and len(mine) == 1 and None not in mine[0] and r.match_date < kick_off:
                held.append((r.match_date, *mine[0][1:]))
        last = held[-5:]
        points = sum(3 * (a > b) + (a == b) for _, a, b in last)
        rest = (kick_off - held[-1][0]).days if held else None
        return len(held), points, sum(a for _, a, _ in last), sum(b for _, _, b in last), rest

    want = []
    for r in matches:
        a, b = r.home_team_goals, r.away_team_goals
        result = None if None in (a, b) else "HDA"[1 + (b > a) - (a > b)]
        want.append((r.match_id, *history(r.home_team_id, r.match_date), *history(r.away_team_id, r.match_date), result))
    assert sorted(map(tuple, build_prematch_features(current_matches(partidas)).collect())) == sorted(want)


def test_restated_rows_are_those_that_differ(partidas):
    cutoff = START + dt.timedelta(days=6)
    late = F.coalesce(F.col("ingestion_date") > F.lit(cutoff), F.lit(True))
    tables = []
    for rows in (partidas.where(~late), partidas):
        table = match_reports.ranked_table(current_matches(rows)).collect()
        tables.append({(r.tournament_id, r.match_season_year, r.team_id): (r.played, r.points, r.goal_difference, r.position) for r in table})
    loaded = {}
    for r in current_matches(partidas).where(late).collect():
        for team in {r.home_team_id, r.away_team_id}:
            key = (r.tournament_id, r.match_season_year, team)
            loaded[key] = loaded.get(key, 0) + 1
    then, now = tables
    missing = (None,) * 4
    want = {
        (*key, *[v for pair in zip(then.get(key, missing), now.get(key, missing)) for v in pair], loaded.get(key, 0))
        for key in {*then, *now} if then.get(key) != now.get(key)
    }
    got = list(map(tuple, build_standings_restatement(partidas, cutoff).collect()))
    assert set(got) == want and len(got) == len(want) > 5
    assert build_standings_restatement(partidas.where(~late), cutoff).isEmpty()


def test_unknown_seasons_are_reported_like_any_other(spark, tmp_path):
    # Made-up matches of one edition whose season is missing.
    rows = [(1, 71, None, 10, 20, 2, 0, START, START), (2, 71, None, 20, 10, 1, None, START, START)]
    matches = spark.createDataFrame(rows, MATCH).withColumn("match_status", F.lit("Match Finished"))
    events = spark.createDataFrame(
        [(1, 1, 10, "7", "8", 5, "Goal", "Normal Goal"), (2, 1, 10, "8", None, 9, "Card", "Yellow Card"), (3, 1, 10, "7", None, 9, "Goal", "Penalty")],
        "event_sk long, match_src_id long, team_id long, player_id string, assist_player_id string, minute int, event_type string, event_detail string",
    )
    assert match_reports.build_season_summary(matches).first().teams == 2
    stats = event_reports.build_player_season_stats(events, matches).collect()
    assert sorted((r.player_id, r.matches, r.goals, r.assists, r.yellow_cards) for r in stats) == [("7", 1, 2, 0, 0), ("8", 1, 0, 1, 1)]
    cards = event_reports.build_team_discipline(events, matches).collect()
    assert sorted((r.team_id, r.yellow_cards, r.played) for r in cards) == [(10, 1, 1), (20, 0, 1)]
    board = {r.team_id: r for r in event_reports.build_team_season_dashboard(events, matches).collect()}
    assert (board[10].home_points, board[10].yellow_cards, board[10].top_scorer, board[10].top_scorer_goals) == (3, 1, "7", 2)
