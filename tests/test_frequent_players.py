"""Players on at least one percent of all events."""

from __future__ import annotations

from pyspark.sql import functions as F

from varzea.plans.sketches import build_frequent_event_players


def test_shares_count_events_without_a_player(spark):
    events = spark.range(1000).select(F.expr("CASE WHEN id < 500 THEN 'a' WHEN id < 510 THEN 'b' WHEN id < 519 THEN 'c' END").alias("player_id"))
    got = {r.player_id: r.share for r in build_frequent_event_players(events).collect()}
    assert got == {"a": 0.5, "b": 0.01}
    assert build_frequent_event_players(events.limit(0)).isEmpty()


def test_events_are_not_read_while_the_report_is_planned(spark):
    unread = spark.range(3).where(F.raise_error(F.lit("read")).isNull()).select(F.lit("a").alias("player_id"))
    assert build_frequent_event_players(unread).columns == ["player_id", "share"]
