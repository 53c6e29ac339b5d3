"""Team strength: Colley and Elo ratings and a match-outcome model.

Colley ratings need a linear solve per tournament edition.  The match rows are
first reduced in Spark to per-pair and per-team counts; only that reduced
system (at most teams x teams entries of one edition, bounded by the fixed
team table) goes to a pandas function per edition.

The outcome model is a multinomial logistic regression trained with Spark ML
on features known before kick-off: each team's record in earlier seasons.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varzea.functions.outcomes import result_letter
from varzea.operators.sides import match_sides
from varzea.plans.common import current_matches, warehouse_store
from varzea.plans.match_reports import EDITION, played_matches
from varzea.sources.feeds import Feeds

COLLEY_SCHEMA = "tournament_id long, match_season_year int, team_id long, rating double, rank int"


def _solve_colley(pdf: pd.DataFrame) -> pd.DataFrame:
    """Solve one edition's Colley system from its pair counts.

    Rows are (team, opponent, games, wins, losses) per ordered pair.
    """
    teams = np.unique(np.concatenate([pdf["team_id"].to_numpy(), pdf["opponent"].to_numpy()]))
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    c = np.eye(n) * 2.0
    b = np.ones(n)
    for t, o, g, w, l in pdf[["team_id", "opponent", "games", "wins", "losses"]].itertuples(index=False):
        i, j = idx[t], idx[o]
        c[i, i] += g
        c[i, j] -= g
        b[i] += (w - l) / 2.0
    r = np.linalg.solve(c, b)
    rounded = np.round(r, 12)
    rank = np.array([1 + int(np.sum(rounded > x)) for x in rounded], dtype=np.int32)
    return pd.DataFrame({
        "tournament_id": pdf["tournament_id"].iloc[0],
        "match_season_year": pdf["match_season_year"].iloc[0],
        "team_id": teams.astype("int64"),
        "rating": r,
        "rank": rank,
    })


def build_colley_ratings(matches: DataFrame) -> DataFrame:
    m = played_matches(matches).where(
        F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
        & (F.col("home_team_id") != F.col("away_team_id"))
    )
    sides = match_sides(m, keep=EDITION).withColumnRenamed("team", "team_id")
    pairs = sides.groupBy(*EDITION, "team_id", "opponent").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("points") == 3, 1)).alias("wins"),
        F.count(F.when(F.col("goals_for") < F.col("goals_against"), 1)).alias("losses"),
    )
    return pairs.groupBy(*EDITION).applyInPandas(_solve_colley, COLLEY_SCHEMA)


# ---- Elo ratings per edition ---------------------------------------------------

ELO_SCHEMA = "tournament_id long, match_season_year int, team_id long, rating double, matches long"
ELO_START, ELO_STEP, ELO_SCALE = 1500.0, 20.0, 400.0


def _elo_rows(edition: tuple, teams: dict[int, list]) -> pa.RecordBatch:
    rows = [(*edition, team, rating, matches) for team, (rating, matches) in teams.items()]
    types = (pa.int64(), pa.int32(), pa.int64(), pa.float64(), pa.int64())
    names = ("tournament_id", "match_season_year", "team_id", "rating", "matches")
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _replay_editions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay matches that arrive sorted by edition and kick-off; only one edition's ratings are held."""
    current, teams = None, {}
    for batch in batches:
        for tournament, season, home, away, result in zip(*(c.to_pylist() for c in batch.columns)):
            if (tournament, season) != current:
                if teams:
                    yield _elo_rows(current, teams)
                current, teams = (tournament, season), {}
            h, a = (teams.setdefault(team, [ELO_START, 0]) for team in (home, away))
            gain = ELO_STEP * (result - 1 / (1 + 10 ** ((a[0] - h[0]) / ELO_SCALE)))
            h[0], a[0] = h[0] + gain, a[0] - gain
            h[1], a[1] = h[1] + 1, a[1] + 1
    if teams:
        yield _elo_rows(current, teams)


def build_edition_elo_ratings(matches: DataFrame) -> DataFrame:
    """Elo rating of each team after its last match of an edition, all starting level.

    Editions are replayed side by side.  Their matches stream through in kick-off order,
    sorted by Spark, so memory holds a rating per team and never an edition's matches.
    """
    home, away = F.col("home_team_goals"), F.col("away_team_goals")
    replayed = played_matches(matches).where(F.col("match_date").isNotNull() & (F.col("home_team_id") != F.col("away_team_id")))
    return (
        replayed.repartition(*EDITION)
        .sortWithinPartitions(*EDITION, "match_date", "match_id")
        .select(*EDITION, "home_team_id", "away_team_id", ((F.signum(home - away) + 1) / 2).alias("result"))
        .mapInArrow(_replay_editions, ELO_SCHEMA)
    )


# ---- match outcome model ------------------------------------------------------

TRAIN_SEASONS = (2011, 2021)
PREDICT_SEASONS = (2022, 2023)
FEATURES = ("home_ppg", "away_ppg", "home_gd", "away_gd", "home_games", "away_games", "ppg_diff", "gd_diff")


def team_history(matches: DataFrame) -> DataFrame:
    """Per team and season, its record over all *earlier* seasons.

    Built from per-team-season totals (small) with a running window over the
    team's seasons, so every feature is known before any match of the season.
    """
    sides = match_sides(played_matches(matches), keep=["match_season_year"]).withColumnRenamed("team", "team_id")
    per_season = sides.where(F.col("team_id").isNotNull()).groupBy("team_id", "match_season_year").agg(
        F.count(F.lit(1)).alias("g"), F.sum("points").alias("p"),
        F.sum(F.col("goals_for") - F.col("goals_against")).alias("d"),
    )
    w = Window.partitionBy("team_id").orderBy("match_season_year").rowsBetween(Window.unboundedPreceding, -1)
    hist = per_season.select(
        "team_id", "match_season_year",
        F.coalesce(F.sum("g").over(w), F.lit(0)).alias("games"),
        F.coalesce(F.sum("p").over(w), F.lit(0)).alias("points"),
        F.coalesce(F.sum("d").over(w), F.lit(0)).alias("gd"),
    )
    # A team's first season in the data has no history: use neutral values.
    return hist.select(
        "team_id", "match_season_year",
        F.col("games").cast("double").alias("games"),
        F.when(F.col("games") > 0, F.col("points") / F.col("games")).otherwise(F.lit(1.35)).alias("ppg"),
        F.when(F.col("games") > 0, F.col("gd") / F.col("games")).otherwise(F.lit(0.0)).alias("gdpg"),
    )


def match_features(matches: DataFrame) -> DataFrame:
    hist = team_history(matches)
    home = hist.select(
        F.col("team_id").alias("home_team_id"), "match_season_year",
        F.col("ppg").alias("home_ppg"), F.col("gdpg").alias("home_gd"), F.log1p("games").alias("home_games"),
    )
    away = hist.select(
        F.col("team_id").alias("away_team_id"), "match_season_year",
        F.col("ppg").alias("away_ppg"), F.col("gdpg").alias("away_gd"), F.log1p("games").alias("away_games"),
    )
    m = played_matches(matches).select(
        "match_id", "match_season_year", "match_date", "home_team_id", "away_team_id",
        result_letter(F.col("home_team_goals"), F.col("away_team_goals")).alias("label_text"),
    )
    feats = m.join(home, ["home_team_id", "match_season_year"], "left").join(away, ["away_team_id", "match_season_year"], "left")
    neutral = {"home_ppg": 1.35, "away_ppg": 1.35, "home_gd": 0.0, "away_gd": 0.0, "home_games": 0.0, "away_games": 0.0}
    feats = feats.fillna(neutral)
    return feats.withColumn("ppg_diff", F.col("home_ppg") - F.col("away_ppg")).withColumn(
        "gd_diff", F.col("home_gd") - F.col("away_gd")
    )


def train_outcome_model(features: DataFrame) -> PipelineModel:
    lo, hi = TRAIN_SEASONS
    train = features.where(F.col("match_season_year").between(lo, hi))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=100, regParam=1e-4, elasticNetParam=0.0),
    ])
    return pipeline.fit(train)


def predict_outcomes(model: PipelineModel, features: DataFrame) -> DataFrame:
    lo, hi = PREDICT_SEASONS
    target = features.where(F.col("match_season_year").between(lo, hi) & F.col("match_date").isNotNull())
    labels = model.stages[0].labels  # alphabetical: A, D, H
    scored = model.transform(target).select("match_id", vector_to_array("probability").alias("__p"))
    pos = {name: i for i, name in enumerate(labels)}
    eps = 1e-12
    cols = {k: F.greatest(F.least(F.col("__p")[pos[v]], F.lit(1 - eps)), F.lit(eps)) for k, v in
            (("p_home", "H"), ("p_draw", "D"), ("p_away", "A"))}
    total = cols["p_home"] + cols["p_draw"] + cols["p_away"]
    return scored.select("match_id", *[(c / total).alias(k) for k, c in cols.items()])


def build_outcome_predictions(matches: DataFrame, model_path: str | None = None) -> DataFrame:
    features = match_features(matches)
    model = train_outcome_model(features)
    if model_path:
        model.write().save(model_path)
    return predict_outcomes(model, features)


# ---- jobs over a feed folder -------------------------------------------------


def colley_ratings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Colley rating and rank of every team in each edition."""
    return build_colley_ratings(current_matches(Feeds(spark, feeds_dir).partidas))


def edition_elo_ratings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Elo rating of every team within each edition."""
    return build_edition_elo_ratings(current_matches(Feeds(spark, feeds_dir).partidas))


def match_outcome_model(spark: SparkSession, feeds_dir: str, warehouse: str | None = None) -> DataFrame:
    """Train on 2011-2021, predict H/D/A probabilities for 2022-2023; the model is saved."""
    store = warehouse_store(spark, warehouse)
    matches = current_matches(Feeds(spark, feeds_dir).partidas)
    return build_outcome_predictions(matches, f"{store.root}/match_outcome_model/{uuid.uuid4().hex[:12]}")
