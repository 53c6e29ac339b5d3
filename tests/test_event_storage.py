"""How the event fact is dealt to its buckets and stored."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from varzea.plans.common import current_matches
from varzea.plans.facts import build_event_fact, build_match_fact
from varzea.sources.feeds import Feeds
from varzea.sources.store import TableStore


def test_events_are_dealt_to_buckets_before_their_keys_are_hashed(spark, tiny):
    f = Feeds(spark, tiny)
    fact = build_event_fact(f.eventos, build_match_fact(current_matches(f.partidas)), buckets=5)
    plan = fact.repartition(5, "event_sk")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(md5(" in plan and "hashpartitioning(event_sk" not in plan


def test_a_write_leaves_no_shuffle_files(spark, tmp_path):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles() -> set[str]:
        files = disk.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffles()
    store = TableStore(spark, str(tmp_path))
    store.write(spark.range(100).groupBy((F.col("id") % 7).alias("k")).count(), "t", key="k")
    assert not shuffles() - before
