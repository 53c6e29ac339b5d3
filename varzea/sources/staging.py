"""Catalog views that let SQL users query the cleaned feeds by name."""

from __future__ import annotations

from pyspark.sql import SparkSession

from varzea.sources.feeds import SILVER_FEEDS, feed_path


def create_staging_views(spark: SparkSession, feeds_dir: str, database: str = "default") -> list[str]:
    """Create or replace one view per feed in ``database`` and return their qualified names.

    A view keeps the query and not its rows or files, so each use reads the files that are there then.
    """
    names = []
    for feed in SILVER_FEEDS:
        path = feed_path(feeds_dir, feed).replace("`", "``")
        names.append(f"{database}.{feed}")
        spark.sql(f"CREATE OR REPLACE VIEW {names[-1]} AS SELECT * FROM parquet.`{path}`")
    return names
