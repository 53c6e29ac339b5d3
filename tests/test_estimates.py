"""Sketches and ratings against exact answers and held-out accuracy."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from conftest import scale_dir
from varzea.plans import ratings, sketches
from varzea.plans.common import current_events, current_matches, with_match_context
from varzea.sources.feeds import Feeds


def test_distinct_players_within_tolerance(spark):
    d = scale_dir("sf0.01")
    f = Feeds(spark, d)
    est = {(r.tournament_id, r.match_season_year): r.players for r in sketches.approx_distinct_players(spark, d).collect()}
    exact = with_match_context(f.eventos.where(F.col("player_id").isNotNull()), current_matches(f.partidas)).groupBy(
        "tournament_id", "match_season_year").agg(F.countDistinct("player_id").alias("n")).collect()
    for r in exact:
        got = est[(r.tournament_id, r.match_season_year)]
        if r.n < 100:
            assert got == r.n
        else:
            assert abs(got - r.n) <= 0.05 * r.n


def test_frequent_players_are_exact(spark, tiny):
    e = current_events(Feeds(spark, tiny).eventos)
    total = e.count()
    expected = {r.player_id: r.n / total for r in e.groupBy("player_id").agg(F.count(F.lit(1)).alias("n")).collect()
                if r.player_id is not None and r.n >= 0.01 * total}
    got = {r.player_id: r.share for r in sketches.frequent_event_players(spark, tiny).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)


def test_colley_ratings_average_one_half(spark, tiny):
    out = ratings.colley_ratings(spark, tiny)
    means = out.groupBy("tournament_id", "match_season_year").agg(F.avg("rating").alias("m")).collect()
    assert means and all(abs(r.m - 0.5) < 1e-9 for r in means)


def test_outcome_model_beats_base_rates(spark):
    d = scale_dir("sf0.01")
    matches = current_matches(Feeds(spark, d).partidas)
    preds = ratings.build_outcome_predictions(matches)
    feats = ratings.match_features(matches)
    train = feats.where(F.col("match_season_year").between(2011, 2021)).groupBy("label_text").count().collect()
    n = sum(r["count"] for r in train)
    base = {r.label_text: r["count"] / n for r in train}
    labels = {r.match_id: r.label_text for r in feats.select("match_id", "label_text").collect()}
    rows = preds.collect()
    assert rows
    col = {"H": "p_home", "D": "p_draw", "A": "p_away"}
    model_ll = np.mean([-math.log(r[col[labels[r.match_id]]]) for r in rows])
    base_ll = np.mean([-math.log(base[labels[r.match_id]]) for r in rows])
    assert all(abs(r.p_home + r.p_draw + r.p_away - 1) < 1e-9 for r in rows)
    assert model_ll <= 0.99 * base_ll
