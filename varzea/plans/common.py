"""Building blocks shared by the warehouse models and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varzea.functions.cleaning import normalized_type
from varzea.operators.relational import current_rows_of_feed, dealt_by
from varzea.session import scratch_path
from varzea.sources.store import TableStore

#: Logical date stamped on gold rows when a run is not given one.  Scheduled
#: runs pass their own; a fixed default keeps reruns comparable.
DEFAULT_RUN_TS = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)

# Event details that count as a scored goal, and those that also count own goals.
SCORED_DETAILS = ("Normal Goal", "Penalty")
GOAL_DETAILS = ("Normal Goal", "Penalty", "Own Goal")


def warehouse_store(spark, warehouse: str | None) -> TableStore:
    """The gold table store at ``warehouse``; a fresh folder under the
    session's checkpoint directory when none is given."""
    return TableStore(spark, warehouse or scratch_path(spark, "warehouse"))


def run_stamp(run_ts: dt.datetime | str | None) -> Column:
    """The run's timestamp as a literal column."""
    value = DEFAULT_RUN_TS if run_ts is None else run_ts
    return F.lit(value).cast("timestamp")


def current_matches(partidas: DataFrame) -> DataFrame:
    """Per ``match_id`` the latest-loaded match row (NULL load time lowest),
    ties to the greatest row.  Corrections and repeats collapse to one row."""
    return current_rows_of_feed(partidas, "match_id", "ingestion_date")


def current_events(eventos: DataFrame) -> DataFrame:
    """Per ``event_sk`` the latest-loaded event row, ties to the greatest row."""
    return current_rows_of_feed(eventos, "event_sk", "ingestion_date")


def is_type(column: str, kind: str) -> Column:
    """Event type equals ``kind`` after trimming, in any case."""
    return normalized_type(F.col(column)) == F.lit(kind)


def goal_events(events: DataFrame, details=SCORED_DETAILS) -> DataFrame:
    """Events of type goal (trimmed, any case) with one of the given details."""
    return events.where(is_type("event_type", "goal") & F.col("event_detail").isin(*details))


def with_match_context(events: DataFrame, matches: DataFrame, columns=("tournament_id", "match_season_year")) -> DataFrame:
    """Inner join of events to their current match, adding match columns.

    Events whose match is unknown drop out.  Both sides are dealt by match id;
    adaptive execution broadcasts the match side when its measured size allows
    and otherwise keeps a shuffle join.
    """
    m = matches.select(F.col("match_id").alias("match_src_id"), *columns)
    return dealt_by(events, "match_src_id").join(m, "match_src_id", "inner")
