"""Dimensions, incremental facts, and laws of the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import scale_dir
from varzea.plans.dimensions import build_dim_players
from varzea.plans.facts import EVENT_FACT, build_match_fact, load_event_fact_incremental, refresh_event_fact
from varzea.plans import match_reports
from varzea.sources.store import TableStore

PLAYER_COLS = (
    "player_sk long, player_id long, player_age int, player_firstname string, player_lastname string, "
    "player_name string, is_injured boolean, player_birth_date date, player_country string, player_place string, "
    "player_height_cm int, player_weight_kg int, player_nationality string, source_file string, ingestion_date timestamp"
)
EVENT_COLS = (
    "event_sk long, match_src_id long, team_id long, team_name string, player_id string, player_name string, "
    "assist_player_id string, assist_player_name string, minute int, extra_time int, match_minute_abs int, "
    "event_type string, event_detail string, comments string, source_file string, ingestion_date timestamp"
)


def _player(spark, rows):
    full = [(i, pid, None, "f", "l", name, False, None, None, None, None, None, None, "s", day)
            for i, (pid, name, day) in enumerate(rows)]
    return spark.createDataFrame(full, PLAYER_COLS)


def _event(sk, pid, name, day, match=1, assist=None):
    return (sk, match, 5, "T", pid, name, assist, None, 10, None, 10, "Goal", "Normal Goal", None, "s", day)


def test_player_dimension_golden_records_and_inferred_members(spark):
    d1, d2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    registry = _player(spark, [(10, "Zeca", d1), (10, "Ana", d2), (10, "Bia", d2), (None, "Nobody", d1)])
    events = spark.createDataFrame([
        _event(1, "10", "Other", d1), _event(2, "20", "Caio", d1), _event(3, "20", "Davi", d1),
        _event(4, "010", "Zero", d1), _event(5, "x7", "X", d1), _event(6, "-1", "M", d1),
        _event(7, None, "N", d1), _event(8, "10", "A", d1, assist="30"),
    ], EVENT_COLS)
    dim = {r.player_src_id: r for r in build_dim_players(registry, events).collect()}
    assert set(dim) == {"10", "20", "010"}
    assert dim["10"].player_name == "Bia"
    assert dim["20"].player_name == "Davi" and dim["20"].player_firstname == "Desconhecido"
    assert dim["20"].is_injured is False and dim["20"].player_age is None
    assert dim["010"].player_sk != dim["10"].player_sk


def test_incremental_event_load_against_full_refresh(spark, tmp_path):
    d1, d2, d3 = (dt.datetime(2024, 1, i) for i in (1, 2, 3))
    matches = spark.createDataFrame(
        [(1, 7, 1, 2, None, dt.datetime(2020, 5, 1, 20), 2020, None, None, None, 1, 0, None, None, None, None, True, d1)],
        "match_id long, tournament_id long, home_team_id long, away_team_id long, venue_id long, match_date timestamp, "
        "match_season_year int, match_round string, match_status string, match_referee string, home_team_goals int, "
        "away_team_goals int, home_team_halftime_goals int, away_team_halftime_goals int, home_team_fulltime_goals int, "
        "away_team_fulltime_goals int, is_finished boolean, ingestion_date timestamp")
    mf = build_match_fact(matches)
    store = TableStore(spark, str(tmp_path / "wh"))
    history = spark.createDataFrame([_event(1, "10", "a", d1), _event(2, "10", "b", d2)], EVENT_COLS)
    refresh_event_fact(store, history, mf)
    silver = spark.createDataFrame([
        _event(1, "11", "a2", d3), _event(3, "10", "c", d3), _event(4, "10", "d", d2),
        _event(5, "10", "e", None), _event(6, "10", "f", d3, match=99),
    ], EVENT_COLS)
    fact = load_event_fact_incremental(store, silver, mf)
    got = {r.event_src_id: r for r in fact.collect()}
    assert set(got) == {1, 2, 3, 6}
    assert got[1].player_sk == "6512bd43d9caa6e02c990b0a82652dca"  # md5('11'): the corrected row won
    assert got[6].match_date is None and got[3].match_date == dt.date(2020, 5, 1)
    again = load_event_fact_incremental(store, silver, mf)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, fact.collect()))
    full = refresh_event_fact(TableStore(spark, str(tmp_path / "wh2")), silver, mf)
    assert {r.event_src_id for r in full.collect()} == {1, 3, 4, 5, 6}


def test_home_and_away_records_add_up_to_the_league_table(spark, tiny):
    ha = match_reports.home_away_standings(spark, tiny)
    summed = ha.groupBy("tournament_id", "match_season_year", "team_id").agg(
        F.sum("played").alias("played"), F.sum("points").alias("points"))
    table = match_reports.standings_as_of_date(spark, tiny, as_of=dt.datetime(2100, 1, 1))
    j = table.join(summed, ["tournament_id", "match_season_year", "team_id"])
    assert j.where((table.played != summed.played) | (table.points != summed.points)).count() == 0
    assert j.count() == table.where(F.col("match_season_year").isNotNull()).count() - table.where(
        F.col("team_id").isNull()).count()


def test_head_to_head_is_symmetric_under_home_away_swap(spark, tiny):
    from varzea.plans.common import current_matches
    from varzea.sources.feeds import Feeds

    m = current_matches(Feeds(spark, tiny).partidas)
    swapped = m.select(
        *[c for c in m.columns if c not in ("home_team_id", "away_team_id", "home_team_goals", "away_team_goals")],
        F.col("away_team_id").alias("home_team_id"), F.col("home_team_id").alias("away_team_id"),
        F.col("away_team_goals").alias("home_team_goals"), F.col("home_team_goals").alias("away_team_goals"),
    )
    a = sorted(map(tuple, match_reports.build_head_to_head(m).collect()))
    b = sorted(map(tuple, match_reports.build_head_to_head(swapped).collect()))
    assert a == b


def test_unbeaten_streaks_match_brute_force(spark, tiny):
    from varzea.plans.common import current_matches
    from varzea.sources.feeds import Feeds

    m = match_reports.played_matches(current_matches(Feeds(spark, tiny).partidas)).toPandas()
    got = {(r.tournament_id, r.match_season_year, r.team_id): (r.longest_unbeaten, r.longest_winning, r.current_unbeaten)
           for r in match_reports.unbeaten_streaks(spark, tiny).collect()}
    sides = []
    for r in m.itertuples():
        for team, gf, ga in ((r.home_team_id, r.home_team_goals, r.away_team_goals),
                             (r.away_team_id, r.away_team_goals, r.home_team_goals)):
            if team == team and team is not None:
                sides.append((r.tournament_id, r.match_season_year, int(team), r.match_date, r.match_id, gf, ga))
    groups = {}
    for s in sides:
        groups.setdefault(s[:3], []).append(s)
    for key, rows in groups.items():
        rows.sort(key=lambda s: (s[3] is not None and s[3] == s[3], s[3] if s[3] == s[3] else 0, s[4]))
        best_u = best_w = cur_u = cur_w = 0
        for s in rows:
            cur_u = cur_u + 1 if s[5] >= s[6] else 0
            cur_w = cur_w + 1 if s[5] > s[6] else 0
            best_u, best_w = max(best_u, cur_u), max(best_w, cur_w)
        assert got[key] == (best_u, best_w, cur_u), key
