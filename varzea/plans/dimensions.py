"""Dimension models: teams, stadiums, tournament editions and players.

Dimensions are rebuilt in full on each run ("type 1": the current feed is the
truth).  Teams and stadiums are keyed by the MD5 of their id and are *not*
deduplicated, so a repeated id in the feed shows up as a repeated key; the
quality rules report it.  Players get a golden record per id plus placeholder
members for ids that events mention but the registry lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varzea.functions.cleaning import is_plain_digits
from varzea.functions.keys import composite_key, surrogate_key
from varzea.operators.relational import current_rows
from varzea.plans.common import run_stamp, warehouse_store
from varzea.sources.feeds import Feeds

# Text given to attributes of a player known only from events ("unknown").
UNKNOWN = "Desconhecido"

PLAYER_COLUMNS = (
    "player_age", "player_firstname", "player_lastname", "player_name", "is_injured", "player_birth_date",
    "player_country", "player_place", "player_height_cm", "player_weight_kg", "player_nationality",
)


def scd1_dimension(df: DataFrame, business_key: str, surrogate: str, run_ts=None, rename_key: str | None = None) -> DataFrame:
    """Hash key first, then every source column but the old surrogate, then
    the run stamp.  Rows are not deduplicated.  ``rename_key`` optionally
    renames the business key in the output."""
    rest = [
        F.col(c).alias(rename_key) if (c == business_key and rename_key) else F.col(c)
        for c in df.columns
        if c != surrogate
    ]
    return df.select(surrogate_key(business_key).alias(surrogate), *rest, run_stamp(run_ts).alias("gold_ingestion_date"))


def build_dim_teams(times: DataFrame, run_ts=None) -> DataFrame:
    return scd1_dimension(times, "team_id", "team_sk", run_ts)


def build_dim_stadiums(estadios: DataFrame, run_ts=None) -> DataFrame:
    return scd1_dimension(estadios, "stadium_id", "stadium_sk", run_ts)


def build_dim_tournaments(torneios: DataFrame, run_ts=None) -> DataFrame:
    """One row per edition row; the key hashes id and season, so a NULL season still gets one."""
    return torneios.select(
        composite_key("tournament_id", "season_year").alias("tournament_sk"),
        F.col("tournament_id").alias("tournament_scr_id"),
        "tournament_name", "country_name", "season_year", "season_start", "season_end",
        "is_current_season", "source_file",
        run_stamp(run_ts).alias("gold_ingestion_date"),
    )


def registered_players(jogadores: DataFrame) -> DataFrame:
    """Golden record per registered id: latest load, then greatest name, then greatest row."""
    known = jogadores.where(F.col("player_id").isNotNull())
    latest = current_rows(known, "player_id", ["ingestion_date", "player_name"])
    return latest.select(F.col("player_id").cast("string").alias("player_src_id"), *PLAYER_COLUMNS)


def inferred_players(eventos: DataFrame, registered: DataFrame) -> DataFrame:
    """Late-arriving members: numeric event player ids the registry lacks.

    Ids are compared as text, so ``'0100'`` is its own member.  Assist ids never
    create members.  The name is the greatest non-NULL name seen on the events.
    The aggregate is partial (map-side), so a hot player id costs one row per
    task before the shuffle.
    """
    seen = (
        eventos.where(F.col("player_id").isNotNull() & is_plain_digits(F.col("player_id")))
        .groupBy(F.col("player_id").alias("player_src_id"))
        .agg(F.max("player_name").alias("player_name"))
    )
    missing = seen.join(registered.select("player_src_id"), "player_src_id", "left_anti")
    return missing.select(
        "player_src_id",
        F.lit(None).cast("int").alias("player_age"),
        F.lit(UNKNOWN).alias("player_firstname"),
        F.lit(UNKNOWN).alias("player_lastname"),
        "player_name",
        F.lit(False).alias("is_injured"),
        F.lit(None).cast("date").alias("player_birth_date"),
        F.lit(UNKNOWN).alias("player_country"),
        F.lit(UNKNOWN).alias("player_place"),
        F.lit(None).cast("int").alias("player_height_cm"),
        F.lit(None).cast("int").alias("player_weight_kg"),
        F.lit(UNKNOWN).alias("player_nationality"),
    )


def build_dim_players(jogadores: DataFrame, eventos: DataFrame, run_ts=None) -> DataFrame:
    registered = registered_players(jogadores)
    members = registered.unionByName(inferred_players(eventos, registered))
    return members.select(
        surrogate_key("player_src_id").alias("player_sk"),
        "player_src_id",
        *PLAYER_COLUMNS,
        run_stamp(run_ts).alias("gold_ingestion_date"),
    )


def build_player_history(jogadores: DataFrame, run_ts=None) -> DataFrame:
    """One row per version of a registered player with the time it was valid.

    A load that changes no attribute adds no version.  ``valid_to`` is the start of the
    next version and NULL for the current one.
    """
    loads = current_rows(jogadores.where(F.col("player_id").isNotNull()), ["player_id", "ingestion_date"], "player_name")
    in_time = Window.partitionBy("player_id").orderBy(F.asc_nulls_first("ingestion_date"))
    attributes = F.struct(*PLAYER_COLUMNS)
    versions = loads.withColumn("changed", ~attributes.eqNullSafe(F.lag(attributes).over(in_time))).where("changed")
    valid_to = F.lead("ingestion_date").over(in_time)
    return versions.select(
        surrogate_key("player_id").alias("player_sk"),
        F.col("player_id").cast("string").alias("player_src_id"),
        *PLAYER_COLUMNS,
        F.col("ingestion_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        run_stamp(run_ts).alias("gold_ingestion_date"),
    )


# ---- jobs over a feed folder -------------------------------------------------


def dim_teams_build(spark: SparkSession, feeds_dir: str, run_ts=None, warehouse: str | None = None) -> DataFrame:
    """Overwrite ``dim_times`` from the team feed and return the stored table."""
    store = warehouse_store(spark, warehouse)
    return store.write(build_dim_teams(Feeds(spark, feeds_dir).times, run_ts), "dim_times")


def dim_stadiums_build(spark: SparkSession, feeds_dir: str, run_ts=None, warehouse: str | None = None) -> DataFrame:
    """Overwrite ``dim_estadios`` from the stadium feed and return the stored table."""
    store = warehouse_store(spark, warehouse)
    return store.write(build_dim_stadiums(Feeds(spark, feeds_dir).estadios, run_ts), "dim_estadios")


def dim_tournaments_build(spark: SparkSession, feeds_dir: str, run_ts=None, warehouse: str | None = None) -> DataFrame:
    """Overwrite ``dim_torneios`` from the tournament feed and return the stored table."""
    store = warehouse_store(spark, warehouse)
    return store.write(build_dim_tournaments(Feeds(spark, feeds_dir).torneios, run_ts), "dim_torneios")


def dim_players_build(spark: SparkSession, feeds_dir: str, run_ts=None, warehouse: str | None = None) -> DataFrame:
    """Overwrite ``dim_jogadores`` (registry golden records plus inferred members)."""
    f = Feeds(spark, feeds_dir)
    store = warehouse_store(spark, warehouse)
    return store.write(build_dim_players(f.jogadores, f.eventos, run_ts), "dim_jogadores")


def player_history_build(spark: SparkSession, feeds_dir: str, run_ts=None, warehouse: str | None = None) -> DataFrame:
    """Overwrite ``dim_jogadores_historico``: how each player was registered at any moment."""
    store = warehouse_store(spark, warehouse)
    return store.write(build_player_history(Feeds(spark, feeds_dir).jogadores, run_ts), "dim_jogadores_historico")
