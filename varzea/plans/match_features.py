"""What was known of both teams before each kick-off, as input for match models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varzea.functions.outcomes import both_scored
from varzea.plans.common import current_matches, warehouse_store
from varzea.sources.feeds import Feeds

RECENT = 5
DAY_MICROS = 24 * 3600 * 1_000_000


def build_prematch_features(matches: DataFrame) -> DataFrame:
    """Recent points, goals and rest of each side before kick-off, and the result as a label.

    Only matches of any tournament that kicked off strictly earlier count, and only those with a score
    and the team on one side.  Matches without a kick-off time are left out; a missing team has no history.

    Each team's matches form one timeline.  A match first carries the sums of the five up to and including it;
    the latest earlier match then hands them to the next kick-off, so no match is joined with its predecessors.
    """
    home, away = F.col("home_team_goals"), F.col("away_team_goals")
    dated = matches.where(F.col("match_date").isNotNull()).withColumn("at", F.unix_micros("match_date"))
    counts = both_scored(home, away) & ~F.col("home_team_id").eqNullSafe(F.col("away_team_id"))
    result = F.when(home > away, "H").when(home == away, "D").when(home < away, "A")

    def side(name: str, scored: Column, conceded: Column) -> Column:
        points = F.when(scored > conceded, 3).when(scored == conceded, 1).otherwise(0)
        return F.struct(
            F.lit(name).alias("side"), F.col(f"{name}_team_id").alias("team_id"),
            points.alias("points"), scored.alias("scored"), conceded.alias("conceded"),
        )

    sides = dated.select(
        "match_id", "at", counts.alias("counts"), result.alias("result"),
        F.inline(F.array(side("home", home, away), side("away", away, home))),
    )
    # Sides without a team have no history; each forms a group of its own, so that no task gets all of them.
    sides = sides.withColumn("spread", F.when(F.col("team_id").isNull(), F.col("match_id"))).repartition("team_id", "spread")
    timeline = Window.partitionBy("team_id", "spread", "counts").orderBy("at", "match_id").rowsBetween(1 - RECENT, 0)
    earlier = Window.partitionBy("team_id", "spread").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    sums = [F.sum(c).over(timeline).alias(c) for c in ("points", "scored", "conceded")]
    known = F.col("counts") & F.col("team_id").isNotNull()
    history = (
        sides.withColumn("recent", F.struct("at", "match_id", *sums))
        .withColumn("matches", F.count(F.when(known, 1)).over(earlier))
        .withColumn("latest", F.max(F.when(known, F.col("recent"))).over(earlier))
    )

    def features(name: str) -> list[Column]:
        def of_side(value: Column) -> Column:
            return F.max(F.when(F.col("side") == name, value))

        recent = [
            of_side(F.coalesce(F.col(f"latest.{c}"), F.lit(0))).cast("bigint").alias(f"{name}_{c}")
            for c in ("points", "scored", "conceded")
        ]
        rest = F.floor((F.col("at") - F.col("latest.at")) / DAY_MICROS).cast("int")
        return [of_side(F.col("matches")).alias(f"{name}_matches"), *recent, of_side(rest).alias(f"{name}_rest_days")]

    return history.groupBy("match_id").agg(*features("home"), *features("away"), F.max("result").alias("result"))


def prematch_features(spark: SparkSession, feeds_dir: str, warehouse: str | None = None) -> DataFrame:
    """Overwrite the feature table with one row per match that has a kick-off time."""
    matches = current_matches(Feeds(spark, feeds_dir).partidas)
    return warehouse_store(spark, warehouse).write(build_prematch_features(matches), "prematch_features")
