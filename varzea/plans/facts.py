"""Fact models: matches and in-match events.

Facts carry hashed foreign keys computed from the business ids, so building
them needs no join to the dimensions.  Both are upserted by key into the
stored fact: matched keys take the batch's values, new keys are added, and no
row is ever deleted.  The event fact loads incrementally from a high-water
mark on the silver load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.functions.keys import composite_key, surrogate_key
from varzea.operators.relational import dealt_by, task_count
from varzea.operators.upsert import after_watermark, guard_batch, high_water_mark, merge_by_key, unique_key_check
from varzea.plans.common import current_events, current_matches, run_stamp, warehouse_store
from varzea.sources.feeds import Feeds
from varzea.sources.store import TableStore

MATCH_FACT = "fct_partidas"
EVENT_FACT = "fct_eventos"


def build_match_fact(matches: DataFrame, run_ts=None) -> DataFrame:
    """Hash keys, scores and status for each (already current) match row.

    A pure projection: no join, no filter, no shuffle.
    """
    return matches.select(
        surrogate_key("match_id").alias("match_sk"),
        F.col("match_id").alias("match_src_id"),
        surrogate_key("home_team_id").alias("home_team_sk"),
        surrogate_key("away_team_id").alias("away_team_sk"),
        surrogate_key("venue_id").alias("venue_sk"),
        composite_key("tournament_id", "match_season_year").alias("tournament_sk"),
        "match_date", "match_season_year", "match_round", "match_status", "match_referee",
        "home_team_goals", "away_team_goals",
        "home_team_halftime_goals", "away_team_halftime_goals",
        "home_team_fulltime_goals", "away_team_fulltime_goals",
        "is_finished",
        F.col("ingestion_date").alias("silver_ingestion_date"),
        run_stamp(run_ts).alias("gold_ingestion_date"),
    )


def build_event_fact(events: DataFrame, match_fact: DataFrame, run_ts=None, buckets: int | None = None) -> DataFrame:
    """Hash keys, strict casts and match context for a batch of events.

    Match date (UTC day of kick-off) and season are copied from the match
    fact by a left join on the match id; events of unknown matches keep NULLs.
    The match side grows with the data, so no broadcast is forced: adaptive
    execution picks one only when the measured side is small.

    Keys are hashed last, so that the join shuffles short ids.  With the ``buckets`` of the
    stored fact, rows are dealt to them before that too, and storing them shuffles no hashes.
    """
    context = match_fact.select(
        F.col("match_src_id").alias("__match_id"),
        F.col("match_date").cast("date").alias("match_date"),
        "match_season_year",
    )
    source = dealt_by(events, "match_src_id").select(
        "event_sk", "match_src_id", "player_id", "team_id", "assist_player_id", "match_minute_abs", "minute", "extra_time",
        "event_type", "event_detail", "comments", "ingestion_date",
    )
    joined = source.join(context, source["match_src_id"] == context["__match_id"], "left")
    if buckets:
        joined = joined.repartition(buckets, surrogate_key("event_sk"))
    return joined.select(
        surrogate_key("event_sk").alias("event_sk"),
        F.col("event_sk").cast("int").alias("event_src_id"),
        surrogate_key("match_src_id").alias("match_sk"),
        surrogate_key("player_id").alias("player_sk"),
        surrogate_key("team_id").alias("team_sk"),
        surrogate_key("assist_player_id").alias("assist_player_sk"),
        F.col("match_src_id").cast("int").alias("match_src_id"),
        F.col("match_minute_abs").cast("int").alias("match_minute_abs"),
        F.col("minute").cast("int").alias("match_minute"),
        F.col("extra_time").cast("int").alias("extra_time"),
        F.col("event_type").cast("string").alias("event_type"),
        F.col("event_detail").cast("string").alias("event_detail"),
        F.col("comments").cast("string").alias("comments"),
        F.col("ingestion_date").alias("silver_ingestion_date"),
        run_stamp(run_ts).alias("gold_ingestion_date"),
        "match_date",
        "match_season_year",
    )


def upsert_match_fact(store: TableStore, partidas: DataFrame, run_ts=None, observe=None) -> DataFrame:
    """Upsert every current match into the stored match fact.

    Schema policy ``ignore``: the target keeps its columns.  A NULL or
    repeated ``match_sk`` rejects the batch and leaves the target unchanged.
    ``observe`` may measure the whole new fact while it is written.
    """
    batch = build_match_fact(current_matches(partidas), run_ts)
    target = store.read_or_none(MATCH_FACT)
    batch = guard_batch(batch, "match_sk", target, on_schema_change="ignore")
    return store.write(merge_by_key(target, batch, "match_sk"), MATCH_FACT, unique_key_check("match_sk"), observe=observe)


def refresh_event_fact(store: TableStore, eventos: DataFrame, match_fact: DataFrame, run_ts=None) -> DataFrame:
    """Rebuild the event fact from all current events, ignoring any watermark.

    Fails, leaving the stored table as it was, when the stored table's
    columns or types differ from the new build's.
    """
    buckets = task_count(eventos)
    batch = build_event_fact(current_events(eventos), match_fact, run_ts, buckets)
    target = store.read_or_none(EVENT_FACT)
    batch = guard_batch(batch, "event_sk", target, on_schema_change="fail")
    return store.write(batch, EVENT_FACT, check=unique_key_check("event_sk"), key="event_sk", buckets=buckets)


def load_event_fact_incremental(store: TableStore, eventos: DataFrame, match_fact: DataFrame, run_ts=None) -> DataFrame:
    """Load events ingested strictly after the stored fact's high-water mark.

    The mark is fetched as one value and applied as a literal filter, which
    Parquet scans can push down.  Late rows at or before the mark, and rows
    with no load time, wait for a full refresh.  With no stored fact, this is a
    full refresh.  Only the batch is written; a run without new rows writes nothing.
    """
    if not store.exists(EVENT_FACT):
        return refresh_event_fact(store, eventos, match_fact, run_ts)
    # A replaced row was never loaded later than what replaced it, so the mark needs no merge.
    mark = high_water_mark(store.history(EVENT_FACT), "silver_ingestion_date")
    arrived = eventos.where(after_watermark("ingestion_date", mark))
    target = store.read(EVENT_FACT)
    if arrived.isEmpty():
        return target
    batch = build_event_fact(current_events(arrived), match_fact, run_ts, store.buckets(EVENT_FACT, arrived))
    batch = guard_batch(batch, "event_sk", target, on_schema_change="fail")
    return store.upsert(batch, EVENT_FACT, "event_sk", check=unique_key_check("event_sk"))


# ---- jobs over a feed folder -------------------------------------------------


def match_fact_upsert(spark: SparkSession, feeds_dir: str, run_ts=None, warehouse: str | None = None) -> DataFrame:
    """Upsert the current matches into ``fct_partidas`` and return the stored fact."""
    return upsert_match_fact(warehouse_store(spark, warehouse), Feeds(spark, feeds_dir).partidas, run_ts)


def event_fact_full_refresh(spark: SparkSession, feeds_dir: str, run_ts=None, warehouse: str | None = None) -> DataFrame:
    """Rebuild ``fct_eventos`` from all current events with match context."""
    f = Feeds(spark, feeds_dir)
    store = warehouse_store(spark, warehouse)
    match_fact = build_match_fact(current_matches(f.partidas), run_ts)
    return refresh_event_fact(store, f.eventos, match_fact, run_ts)


def event_fact_incremental_load(spark: SparkSession, feeds_dir: str, run_ts=None, warehouse: str | None = None) -> DataFrame:
    """Load ``fct_eventos`` from the stored watermark (a full load when the
    warehouse has no event fact yet)."""
    f = Feeds(spark, feeds_dir)
    store = warehouse_store(spark, warehouse)
    match_fact = build_match_fact(current_matches(f.partidas), run_ts)
    return load_event_fact_incremental(store, f.eventos, match_fact, run_ts)
