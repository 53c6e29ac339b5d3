"""Title races, time in the lead, Elo, player history, event repairs and gated publishing.

All teams, players, scores and dates are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from varzea.plans import dimensions, event_reports, match_reports, ratings
from varzea.plans.common import current_matches
from varzea.sources.feeds import Feeds

MATCH = (
    "match_id long, tournament_id long, match_season_year int, home_team_id long, away_team_id long, "
    "home_team_goals int, away_team_goals int, match_status string, match_date timestamp"
)
DONE = "Match Finished"


def _day(n: int) -> dt.datetime:
    return dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def _matches(spark, rows):
    return spark.createDataFrame([(i, 71, *row, _day(i)) for i, row in enumerate(rows)], MATCH)


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_title_is_open_until_no_rival_can_catch_up(spark):
    matches = _matches(spark, [
        (2020, 1, 2, 2, 0, DONE), (2020, 1, 3, 1, 0, " Match Finished "), (2020, 2, 3, None, None, "Not Started"),
        (2020, 3, 2, None, None, "Match Cancelled"),
        (2021, 1, 2, 1, 0, DONE), (2021, 2, 3, None, None, "Not Started"), (2021, 1, 3, None, None, "Not Started"),
        (2022, 1, 2, 1, 1, DONE), (2022, None, 3, 0, 1, DONE),
    ])
    race = match_reports.build_title_race(matches)
    assert _rows(race, "match_season_year", "team_id", "played", "points", "position", "remaining", "max_points", "title") == [
        (2020, 1, 2, 6, 1, 0, 6, "won"), (2020, 2, 1, 0, 3, 1, 3, "out"), (2020, 3, 1, 0, 2, 1, 3, "out"),
        (2021, 1, 1, 3, 1, 1, 6, "open"), (2021, 2, 1, 0, 2, 1, 3, "open"), (2021, 3, 0, 0, 3, 2, 6, "open"),
        (2022, 1, 1, 1, 2, 0, 1, "out"), (2022, 2, 1, 1, 2, 0, 1, "out"), (2022, 3, 1, 3, 1, 0, 3, "won"),
    ]
    unplayed = race.where("match_season_year = 2021 and team_id = 3").first()
    assert unplayed["goals_for"] is None and unplayed["goal_difference"] is None


def test_minutes_in_the_lead(spark):
    matches = _matches(spark, [(2020, 1, 2, 1, 1, DONE), (2020, 2, 1, 0, 0, DONE), (2020, 1, 2, None, 1, DONE)])
    goals = [
        (0, 1, 45), (0, 2, 60), (0, 2, 60), (0, 1, 60), (0, 2, 80), (0, 2, 93),  # ahead 45-60, level to 80, then behind
        (0, 9, 10), (0, 1, None), (2, 1, 5),  # another team, no minute, no score
    ]
    events = spark.createDataFrame(goals, "match_src_id long, team_id long, minute int").selectExpr(
        "*", "'Goal' as event_type", "'Normal Goal' as event_detail"
    )
    lead = event_reports.build_time_in_lead(events, matches)
    assert _rows(lead, "team_id", "matches", "minutes_ahead", "minutes_level", "minutes_behind") == [
        (1, 2, 15, 155, 10), (2, 2, 10, 155, 15),
    ]


def test_elo_replays_each_edition_on_its_own(spark):
    rows = [(2020, 1, 2, 1, 0, DONE), (2020, 2, 1, 0, 0, DONE), (2021, 1, 2, 0, 3, DONE), (None, 3, 4, 1, 1, DONE), (2020, 5, 5, 1, 0, DONE)]
    elo = {(r[1], r[2]): (r[3], r[4]) for r in ratings.build_edition_elo_ratings(_matches(spark, rows)).collect()}
    expected_away = 1 / (1 + 10 ** ((1510 - 1490) / 400))  # team 2 at home to team 1, after losing to it
    assert elo[2020, 2] == (pytest.approx(1490 + 20 * (0.5 - expected_away)), 2)
    assert elo[2020, 1][0] + elo[2020, 2][0] == pytest.approx(3000)
    assert elo[2021, 1] == (1490, 1) and elo[2021, 2] == (1510, 1)
    assert elo[None, 3] == elo[None, 4] == (1500, 1)
    assert len(elo) == 6


def test_elo_does_not_depend_on_batches(spark, tiny):
    matches = current_matches(Feeds(spark, tiny).partidas)
    whole = _rows(ratings.build_edition_elo_ratings(matches), "*")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert _rows(ratings.build_edition_elo_ratings(matches), "*") == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_player_history_has_a_version_per_change(spark):
    attributes = [c for c in dimensions.PLAYER_COLUMNS if c not in ("player_name", "player_age")]
    loads = [(7, "Ana", 20, 0), (7, "Ana", 20, 1), (7, "Ana", None, 2), (7, "Bia", 21, 3), (7, "Ana", 50, 3), (7, "Ana", 20, 4), (None, "X", 1, 0)]
    players = spark.createDataFrame(
        [(i, n, a, _day(d)) for i, n, a, d in loads], "player_id long, player_name string, player_age int, ingestion_date timestamp"
    ).selectExpr("*", *[f"cast(null as string) as {c}" for c in attributes])
    history = dimensions.build_player_history(players).selectExpr(
        "player_name", "player_age", "datediff(valid_from, '2020-01-01') as start", "datediff(valid_to, '2020-01-01') as end", "is_current"
    )
    assert [tuple(r) for r in history.orderBy("start").collect()] == [
        ("Ana", 20, 0, 2, False), ("Ana", None, 2, 3, False), ("Bia", 21, 3, 4, False), ("Ana", 20, 4, None, True),
    ]


def test_current_history_equals_the_player_dimension(spark, tiny):
    feeds = Feeds(spark, tiny)
    columns = ["player_src_id", *dimensions.PLAYER_COLUMNS]
    current = dimensions.build_player_history(feeds.jogadores).where("is_current").select(*columns)
    registered = dimensions.registered_players(feeds.jogadores).select(*columns)
    assert current.count() == registered.count()
    assert current.exceptAll(registered).isEmpty()
