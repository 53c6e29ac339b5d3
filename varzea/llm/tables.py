"""Reading corpus tables and cutting lineage on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varzea.session import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialized(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read finished files, so a lost executor costs a reread and not
    a second run of the work before them.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
