"""Approximate and heavy-hitter reports.

Quantiles use Spark's Greenwald-Khanna based
``percentile_approx``.  Heavy hitters are exact counts with map-side partial
aggregation - cheap enough at any scale - filtered against the total, a single
number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.plans.common import GOAL_DETAILS, current_events, current_matches, goal_events, with_match_context
from varzea.sources.feeds import Feeds

QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01


def build_approx_distinct_players(eventos: DataFrame, matches: DataFrame) -> DataFrame:
    """Distinct players per edition, counted exactly.

    Repeated (edition, player) pairs collapse in every task before the shuffle, so a hot
    player id costs one row per task and edition.
    """
    keys = ["tournament_id", "match_season_year"]
    pairs = with_match_context(eventos.where(F.col("player_id").isNotNull()), matches).select(*keys, "player_id").distinct()
    return pairs.groupBy(*keys).agg(F.count("*").cast("double").alias("players"))


def build_approx_goal_minute_quantiles(events: DataFrame, matches: DataFrame) -> DataFrame:
    goals = with_match_context(
        goal_events(events, GOAL_DETAILS).where(F.col("match_minute_abs").isNotNull()), matches, columns=("tournament_id",)
    )
    q = goals.groupBy("tournament_id").agg(
        F.count(F.lit(1)).alias("goals"),
        F.percentile_approx("match_minute_abs", [0.25, 0.5, 0.75, 0.9], QUANTILE_ACCURACY).alias("__q"),
    )
    return q.select(
        "tournament_id", "goals",
        *[F.col("__q")[i].cast("int").alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))],
    )


def build_frequent_event_players(events: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    counts = events.groupBy("player_id").agg(F.count(F.lit(1)).alias("n"))  # events without a player count in the total
    total = counts.agg(F.sum("n").alias("total"))
    frequent = counts.crossJoin(F.broadcast(total)).where(
        F.col("player_id").isNotNull() & (F.col("n") >= F.lit(float(share)) * F.col("total"))
    )
    return frequent.select("player_id", (F.col("n") / F.col("total")).alias("share"))


# ---- jobs over a feed folder -------------------------------------------------


def approx_distinct_players(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct players in events per edition."""
    f = Feeds(spark, feeds_dir)
    return build_approx_distinct_players(f.eventos, current_matches(f.partidas))


def approx_goal_minute_quantiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of goal minutes per tournament."""
    f = Feeds(spark, feeds_dir)
    return build_approx_goal_minute_quantiles(current_events(f.eventos), current_matches(f.partidas))


def frequent_event_players(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Player ids on at least one percent of current events."""
    return build_frequent_event_players(current_events(Feeds(spark, feeds_dir).eventos))
