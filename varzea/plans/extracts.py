"""Small but complete copies of the feeds for test builds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.operators.relational import null_safe_join
from varzea.session import scratch_path
from varzea.sources.feeds import Feeds, feed_path, read_feed


def edition_feeds(f: Feeds, tournament_id: int, season: int) -> dict[str, DataFrame]:
    """All six feeds, cut to what the matches of one tournament edition refer to.

    Rows are kept whole and repeats stay.  A match belongs here when any of its rows names the edition, so corrections that
    move a match come along.  Each feed is cut by a semi join with the few ids in use.
    """
    here = (F.col("tournament_id") == tournament_id) & (F.col("match_season_year") == season)
    matches = f.partidas.join(f.partidas.where(here).select("match_id").distinct(), "match_id", "left_semi")
    ids = matches.select(F.col("match_id").alias("match_src_id")).distinct()
    events = f.eventos.join(ids, "match_src_id", "left_semi").select(f.eventos.columns)

    def used(rows: DataFrame, columns: tuple[str, ...], name: str) -> DataFrame:
        return rows.select(F.explode(F.array(*columns)).alias(name)).distinct()

    teams = used(matches, ("home_team_id", "away_team_id"), "team_id").union(used(events, ("team_id",), "team_id"))
    players = used(events, ("player_id", "assist_player_id"), "id")
    editions = matches.select("tournament_id", F.col("match_season_year").alias("season_year")).distinct()
    registry = f.jogadores
    return {
        "torneios": null_safe_join(f.torneios, editions, ["tournament_id", "season_year"], "left_semi"),
        "times": f.times.join(teams, "team_id", "left_semi").select(f.times.columns),
        "estadios": f.estadios.join(used(matches, ("venue_id",), "stadium_id"), "stadium_id", "left_semi").select(f.estadios.columns),
        "jogadores": registry.join(players, registry["player_id"].cast("string") == players["id"], "left_semi"),
        "partidas": matches.select(f.partidas.columns),
        "eventos": events,
    }


def dev_dataset_extract(
    spark: SparkSession, feeds_dir: str, tournament_id: int = 71, season: int = 2023, target: str | None = None
) -> DataFrame:
    """Write one edition's copy of the feeds to ``target``, a new folder, and count all and kept rows of each feed."""
    folder = target or scratch_path(spark, "extract")
    counts = None
    for feed, rows in edition_feeds(Feeds(spark, feeds_dir), tournament_id, season).items():
        rows.write.parquet(feed_path(folder, feed))
        total, kept = (
            read_feed(spark, place, feed).agg(F.count(F.lit(1)).alias(name))
            for place, name in ((feeds_dir, "rows_total"), (folder, "rows_kept"))
        )
        row = total.crossJoin(kept).select(F.lit(feed).alias("table_name"), "rows_total", "rows_kept")  # one row each
        counts = row if counts is None else counts.unionByName(row)
    return counts
