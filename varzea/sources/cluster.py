"""Clustered rewrites for data skipping.

Rows are ordered by a Z-order value - the interleaved bits of their ranks in two
columns - then range-partitioned into the requested number of files and sorted
within each.  Ranks are equal-depth bins between approximate quantiles, so a few
extreme values leave the order of all others as it is.  Every file then covers a narrow range of both
columns, so Parquet min/max statistics let filters on either column skip most
files.  Everything runs as built-in expressions; the range bounds come from
Spark's distributed sampling.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.plans.common import warehouse_store
from varzea.sources.feeds import Feeds

#: Bins per column: 2 to the power of this.
RANK_BITS = 10


def _spread_bits(v: Column) -> Column:
    """Spread the low 16 bits of ``v`` to the even bit positions of 32."""
    x = v.cast("bigint")
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        x = F.shiftleft(x, shift).bitwiseOR(x).bitwiseAND(F.lit(mask))
    return x


def _with_rank(df: DataFrame, column: str, rank: str) -> DataFrame:
    """Add the equal-depth bin of a numeric column, spread over all ``RANK_BITS``; NULLs form the last one."""
    bins = 1 << RANK_BITS
    number = F.col(column).cast("double")
    cuts = df.select(number.alias(column)).approxQuantile(column, [i / bins for i in range(1, bins - 1)], 0.5 / bins)
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    binned = Bucketizer(splits=splits, inputCol="__number", outputCol=rank, handleInvalid="keep")
    ranked = binned.transform(df.withColumn("__number", number)).drop("__number")
    return ranked.withColumn(rank, F.floor(F.col(rank) * (bins / len(splits))))  # few values have few bins


def z_order(df: DataFrame, first: str, second: str) -> DataFrame:
    """Add ``__z``: the interleaved bits of the ranks in two numeric columns."""
    ranked = _with_rank(_with_rank(df, first, "__first"), second, "__second")
    z = F.shiftleft(_spread_bits(F.col("__first")), 1).bitwiseOR(_spread_bits(F.col("__second")))
    return ranked.withColumn("__z", z).drop("__first", "__second")


def cluster_rewrite(df: DataFrame, first: str, second: str, files: int) -> DataFrame:
    """``df`` reorganised into about ``files`` partitions clustered on two columns."""
    zed = z_order(df, first, second)
    return zed.repartitionByRange(files, "__z").sortWithinPartitions("__z").drop("__z")


def match_fact_cluster_rewrite(spark: SparkSession, feeds_dir: str, files: int = 8, warehouse: str | None = None) -> DataFrame:
    """Rewrite the match table clustered on match id and season; returns the rewritten table."""
    matches = Feeds(spark, feeds_dir).partidas
    store = warehouse_store(spark, warehouse)
    return store.write(cluster_rewrite(matches, "match_id", "match_season_year", files), "partidas_clustered")
