"""Readers for the cleaned ("silver") feeds.

A feed folder holds one Parquet dataset per feed, named after it.  Readers
return lazy DataFrames, so filters and column pruning reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The six cleaned feeds and the raw player feed, by their table names.
SILVER_FEEDS = ("torneios", "times", "estadios", "jogadores", "partidas", "eventos")
RAW_PLAYER_FEED = "jogadores_brutos"


def feed_path(feeds_dir: str, name: str) -> str:
    return f"{feeds_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """Read one feed by its logical name."""
    return spark.read.parquet(feed_path(feeds_dir, name))


def use_utc(spark: SparkSession) -> None:
    """Kick-off days, load days and date casts are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


class Feeds:
    """Lazy access to every feed of one folder: ``Feeds(spark, d).partidas``.

    Sets the session time zone to UTC, in which the warehouse's days are defined.
    """

    def __init__(self, spark: SparkSession, feeds_dir: str):
        use_utc(spark)
        self.spark = spark
        self.dir = feeds_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SILVER_FEEDS or name == RAW_PLAYER_FEED:
            return read_feed(self.spark, self.dir, name)
        raise AttributeError(name)
