"""What later loads changed in league tables that were already published."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.plans.common import current_matches
from varzea.plans.match_reports import EDITION, ranked_table
from varzea.sources.feeds import Feeds

DEFAULT_CUTOFF = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
COMPARED = ("played", "points", "goal_difference", "position")


def build_standings_restatement(partidas: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """League-table rows that differ between the matches loaded by ``cutoff`` and all matches.

    Compared are matches played, points, goal difference and position; a table that lacks the team has NULLs.
    ``matches_loaded`` counts the team's matches there that were loaded later or at an unknown time.  Both tables and
    the count are laid on top of each other and brought together by one aggregate, in which NULL is a key like any other.
    """
    keys = [*EDITION, "team_id"]
    by_then = F.col("ingestion_date") <= F.lit(cutoff).cast("timestamp")
    now = current_matches(partidas)
    tables = {"then": ranked_table(current_matches(partidas.where(by_then))), "now": ranked_table(now)}
    late = now.where(~F.coalesce(by_then, F.lit(False)))
    sides = late.select(*EDITION, F.explode(F.array_distinct(F.array("home_team_id", "away_team_id"))).alias("team_id"))
    rows = sides.groupBy(*keys).agg(F.count(F.lit(1)).alias("loaded"))
    for moment, table in tables.items():
        rows = rows.unionByName(table.select(*keys, F.struct(*COMPARED).alias(moment)), allowMissingColumns=True)
    both = rows.groupBy(*keys).agg(F.max("then").alias("then"), F.max("now").alias("now"), F.sum("loaded").alias("loaded"))
    return both.where(~F.col("then").eqNullSafe(F.col("now"))).select(
        *keys,
        *[F.col(f"{moment}.{c}").alias(f"{c}_{moment}") for c in COMPARED for moment in tables],
        F.coalesce("loaded", F.lit(0)).alias("matches_loaded"),
    )


def standings_restatement(spark: SparkSession, feeds_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """League-table rows that loads after ``cutoff`` changed, then and now."""
    return build_standings_restatement(Feeds(spark, feeds_dir).partidas, cutoff)
