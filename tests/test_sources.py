"""Raw landing: mixed encodings, bronze appends, schema drift and clustered rewrites."""

from __future__ import annotations

import codecs
import json

import pytest
from pyspark.sql import functions as F

from conftest import spark_rows
from varzea.sources.cluster import cluster_rewrite
from varzea.sources.feeds import Feeds
from varzea.sources.store import TableStore

# Team names made up for the test, with accents and a trailing blank.
ROWS = "id,name\n1,São\n2,Grêmio \n3,\n"


def test_cluster_rewrite_keeps_rows_and_narrows_files(spark, tiny, tmp_path):
    m = Feeds(spark, tiny).partidas
    out_path = str(tmp_path / "clustered")
    cluster_rewrite(m, "match_id", "match_season_year", 4).write.parquet(out_path)
    back = spark.read.parquet(out_path)
    assert spark_rows(back) == spark_rows(m)
    per_file = back.groupBy(F.input_file_name()).agg(
        (F.max("match_season_year") - F.min("match_season_year")).alias("span")).collect()
    assert len(per_file) >= 2
    assert min(r.span for r in per_file) < 12


def _files(folder) -> dict:
    return {str(p.relative_to(folder)): p.read_bytes() for p in folder.rglob("*.parquet")}


def test_upserts_leave_stored_rows_unshuffled(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.range(5000).selectExpr("id AS k", "'old' AS v"), "t", key="k")
    batch = spark.range(4990, 5010).selectExpr("id AS k", "'new' AS v")
    table = store.upsert(batch, "t", "k")
    assert {r.v: r.n for r in table.groupBy("v").agg(F.count("*").alias("n")).collect()} == {"old": 4990, "new": 20}
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Bucketed: true" in plan
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = table.join(batch.select("k"), "k", "left_anti")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 4990 and plan.count("Exchange hashpartitioning") == 1  # the batch alone
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_one_extreme_value_leaves_clustered_files_even(spark, tmp_path):
    rows = spark.range(8000).selectExpr("id AS match_id", "CAST(id % 12 AS INT) AS season")
    rows = rows.union(spark.createDataFrame([(10**15, 3), (None, None)], "match_id long, season int"))
    cluster_rewrite(rows, "match_id", "season", 8).write.parquet(str(tmp_path / "c"))
    held = spark.read.parquet(str(tmp_path / "c")).groupBy(F.input_file_name()).agg(
        F.count("*").alias("n"), (F.max("season") - F.min("season")).alias("seasons")
    ).collect()
    assert sum(r.n for r in held) == 8002 and len(held) == 8
    assert max(r.n for r in held) < 2000 and min(r.seasons for r in held) <= 6
