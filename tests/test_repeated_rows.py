"""Counting exact copies without comparing rows that cannot have any."""

from __future__ import annotations

from varzea.plans.feed_checks import duplicate_rows


def test_only_rows_that_may_have_copies_are_compared_whole(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None), (2, None), (3, "c")], "k long, name string")
    report = duplicate_rows(rows, "t")
    assert tuple(report.first()) == ("t", 7, 4, 3)
    assert tuple(duplicate_rows(rows.limit(0), "t").first()) == ("t", 0, 0, 0)
    assert "xxhash64(k" in report._jdf.queryExecution().executedPlan().toString()
