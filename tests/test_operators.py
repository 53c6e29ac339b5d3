"""Keys, current-row selection, ranking, sides, quality rules and merge guards."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from varzea.functions.keys import composite_key, surrogate_key
from varzea.functions.cleaning import is_plain_digits, leading_int, parse_flag
from varzea.operators.relational import competition_rank, current_rows
from varzea.operators.sides import match_sides
from varzea.plans.common import with_match_context


def test_key_vectors(spark):
    df = spark.createDataFrame([(1, 71, 2023), (None, None, None)], "a long, t long, s int")
    rows = df.select(surrogate_key("a").alias("k"), composite_key("t", "s").alias("c")).collect()
    assert rows[0].k == "c4ca4238a0b923820dcc509a6f75849b"
    assert rows[0].c == "373af87926ea88759cde7f3179e9c359"
    assert rows[1].k is None
    assert rows[1].c == "7d010443693eec253a121e2aa2ba177c"


def test_current_rows_latest_then_greatest_row(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    df = spark.createDataFrame(
        [(1, t1, "Zeca"), (1, t2, "Ana"), (1, t2, "Bia"), (2, None, "x"), (2, t1, "a"), (3, None, "p"), (3, None, "q")],
        "k long, ingestion_date timestamp, name string",
    )
    got = {r.k: r.name for r in current_rows(df, "k").collect()}
    assert got == {1: "Bia", 2: "a", 3: "q"}


def test_competition_rank_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([1, 2, None]), f"p{i}", rnd.choice([0, 1, 1, 2, 3, 3, 5])) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, p string, score int")
    got = {(r.g, r.p): r["rank"] for r in competition_rank(df, ["g"], "score").collect()}
    for g, p, s in rows:
        better = sum(1 for g2, _, s2 in rows if g2 == g and s2 > s)
        assert got[(g, p)] == 1 + better


def test_match_sides_swap_goals_and_count_null_as_loss(spark):
    m = spark.createDataFrame([(1, 10, 20, 2, 1), (2, 10, 20, None, None)],
                              "match_id long, home_team_id long, away_team_id long, home_team_goals int, away_team_goals int")
    rows = {(r.match_id, r.side): r for r in match_sides(m, keep=["match_id"]).collect()}
    assert rows[(1, "home")].points == 3 and rows[(1, "away")].points == 0
    assert rows[(1, "away")].goals_for == 1 and rows[(1, "away")].team == 20
    assert rows[(2, "home")].result == "D" and rows[(2, "away")].result == "D"


def test_cleaning_expressions(spark):
    df = spark.createDataFrame([("180 cm", "True", "123"), ("n/a", "FALSE", "12x"), (" 75kg ", "yes", "1\n"), (None, None, None)],
                               "m string, f string, i string")
    rows = df.select(leading_int(F.col("m")).alias("m"), parse_flag(F.col("f")).alias("f"),
                     is_plain_digits(F.col("i")).alias("i")).collect()
    assert [r.m for r in rows] == [180, None, 75, None]
    assert [r.f for r in rows] == [True, False, None, None]
    assert [r.i for r in rows] == [True, False, False, None]


def test_events_meet_matches_in_as_many_tasks_as_set(spark):
    events = spark.range(1000).select((F.col("id") % 100).alias("match_src_id"))
    matches = spark.range(100).select(F.col("id").alias("match_id"), F.lit(1).alias("tournament_id"), F.lit(2024).alias("match_season_year"))
    tasks = with_match_context(events, matches).select(F.spark_partition_id()).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))
