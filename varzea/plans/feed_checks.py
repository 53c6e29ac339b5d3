"""Checks on the cleaned feeds before they reach the warehouse.

Each report pre-aggregates by key before any join or wide comparison, so
repeated or hot keys cost one row per task, and only keys that actually repeat
are compared column by column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.operators.relational import split_repeated
from varzea.sources.feeds import RAW_PLAYER_FEED, SILVER_FEEDS, Feeds

# Business keys of the feeds.
FEED_KEYS = {
    "times": ["team_id"],
    "estadios": ["stadium_id"],
    "torneios": ["tournament_id", "season_year"],
    "jogadores": ["player_id"],
    "partidas": ["match_id"],
    "eventos": ["event_sk"],
}

# Business and reference keys whose NULLs are counted, per feed.
NULL_CHECKED = (
    ("times", "team_id"), ("estadios", "stadium_id"), ("torneios", "tournament_id"), ("torneios", "season_year"),
    ("jogadores", "player_id"), ("partidas", "match_id"), ("partidas", "home_team_id"), ("partidas", "away_team_id"),
    ("partidas", "venue_id"), ("partidas", "match_season_year"), ("partidas", "ingestion_date"),
    ("eventos", "event_sk"), ("eventos", "match_src_id"), ("eventos", "team_id"), ("eventos", "player_id"),
    ("eventos", "ingestion_date"),
)

# Accepted season range, inclusive.
SEASON_RANGE = (2010, 2024)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def repeated_keys(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Keys (all parts non-NULL) on more than one row, with occurrences and the
    number of distinct rows among them (all columns, NULLs equal)."""
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    # Only rows of repeated keys are grouped on all columns.
    rows = keyed.join(counts.select(*keys), keys, "left_semi")
    distinct = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__c")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("distinct_rows")
    )
    out = counts.join(distinct, keys)
    key_value = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    return out.select(
        F.lit(table).alias("table_name"), key_value.alias("key_value"),
        F.col("occurrences").cast("bigint"), F.col("distinct_rows").cast("bigint"),
    )


def build_feed_unique_keys(feeds: dict[str, DataFrame]) -> DataFrame:
    return _union([repeated_keys(feeds[t], t, k) for t, k in FEED_KEYS.items()])


def build_feed_null_keys(feeds: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table in dict.fromkeys(t for t, _ in NULL_CHECKED):
        cols = [c for t, c in NULL_CHECKED if t == table]
        agg = feeds[table].agg(
            F.count(F.lit(1)).alias("total_rows"),
            *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}") for c in cols],
        )
        parts.append(
            agg.select(
                F.inline(F.array(*[
                    F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                             F.col(f"n_{c}").cast("bigint").alias("null_rows"),
                             F.col("total_rows").cast("bigint").alias("total_rows"))
                    for c in cols
                ]))
            )
        )
    return _union(parts)


def build_feed_accepted_seasons(partidas: DataFrame, torneios: DataFrame) -> DataFrame:
    lo, hi = SEASON_RANGE

    def outside(df: DataFrame, table: str, col: str) -> DataFrame:
        bad = df.where(F.col(col).isNotNull() & ((F.col(col) < lo) | (F.col(col) > hi)))
        return bad.groupBy(F.col(col).cast("int").alias("season_year")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), "season_year", "rows"
        )

    return outside(partidas, "partidas", "match_season_year").unionByName(outside(torneios, "torneios", "season_year"))


def orphan_counts(child: DataFrame, name: str, child_keys: list[str], parent: DataFrame, parent_keys: list[str]) -> DataFrame:
    """Child rows (all key parts non-NULL) with no parent, and distinct such keys."""
    present = child.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in child_keys]))
    per_key = present.groupBy(*[F.col(c).alias(f"__k{i}") for i, c in enumerate(child_keys)]).agg(
        F.count(F.lit(1)).alias("n")
    )
    parents = parent.select(*[F.col(c).alias(f"__k{i}") for i, c in enumerate(parent_keys)]).distinct()
    orphans = per_key.join(parents, [f"__k{i}" for i in range(len(child_keys))], "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_orphans"),
    ).select(F.lit(name).alias("child"), "orphan_rows", "distinct_orphans")


def build_feed_orphan_references(feeds: dict[str, DataFrame]) -> DataFrame:
    p, e = feeds["partidas"], feeds["eventos"]
    teams, stadiums = feeds["times"], feeds["estadios"]
    players = feeds["jogadores"].select(F.col("player_id").cast("string").alias("player_id"))
    return _union([
        orphan_counts(p, "partidas.home_team_id", ["home_team_id"], teams, ["team_id"]),
        orphan_counts(p, "partidas.away_team_id", ["away_team_id"], teams, ["team_id"]),
        orphan_counts(p, "partidas.venue_id", ["venue_id"], stadiums, ["stadium_id"]),
        orphan_counts(p, "partidas.tournament_id", ["tournament_id", "match_season_year"], feeds["torneios"],
                      ["tournament_id", "season_year"]),
        orphan_counts(e, "eventos.match_src_id", ["match_src_id"], p, ["match_id"]),
        orphan_counts(e, "eventos.team_id", ["team_id"], teams, ["team_id"]),
        orphan_counts(e, "eventos.player_id", ["player_id"], players, ["player_id"]),
        orphan_counts(e, "eventos.assist_player_id", ["assist_player_id"], players, ["player_id"]),
    ])


def duplicate_rows(df: DataFrame, table: str) -> DataFrame:
    """Total rows, distinct rows (all columns, NULLs equal) and surplus copies.

    Only rows that may have copies are compared whole.
    """
    once, repeated = split_repeated(df, df.columns)
    per_row = repeated.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__c")).select("__c")
    per_row = per_row.unionByName(once.select(F.lit(1).cast("bigint").alias("__c")))
    return per_row.agg(
        F.coalesce(F.sum("__c"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select(F.lit(table).alias("table_name"), "total_rows", "distinct_rows",
             (F.col("total_rows") - F.col("distinct_rows")).alias("surplus"))


def build_duplicate_rows_report(feeds: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_rows(df, t) for t, df in feeds.items()])


def build_team_name_conflicts(times: DataFrame) -> DataFrame:
    teams = times.where(F.col("team_id").isNotNull())
    grouped = teams.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set("team_name")).alias("names"),
        F.sort_array(F.collect_set("team_code")).alias("codes"),
        F.max(F.col("team_name").isNull().cast("int")).alias("__null_name"),
        F.max(F.col("team_code").isNull().cast("int")).alias("__null_code"),
    )
    n_names = F.size("names") + F.col("__null_name")
    n_codes = F.size("codes") + F.col("__null_code")
    conflicts = grouped.where((n_names > 1) | (n_codes > 1))
    return conflicts.select(
        "team_id", "rows", "names", "codes",
        (F.size(F.array_distinct(F.transform("names", lambda n: F.trim(n)))) <= 1).alias("trim_only"),
    )


def build_player_name_variants(eventos: DataFrame) -> DataFrame:
    """Names are counted per (id, name) first; the hot player id then holds
    one row per spelling, never one per event."""
    per_name = eventos.where(F.col("player_id").isNotNull()).groupBy("player_id", "player_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    grouped = per_name.groupBy("player_id").agg(
        F.sort_array(F.collect_list("player_name")).alias("names"),
        F.sum("n").cast("bigint").alias("events"),
    )
    variants = grouped.where(F.size("names") > 1)
    return variants.select(
        "player_id", "names", "events",
        (F.size(F.array_distinct(F.transform("names", lambda n: F.lower(n)))) <= 1).alias("case_only"),
    )


# ---- jobs over a feed folder -------------------------------------------------


def _feeds(spark: SparkSession, feeds_dir: str, raw: bool = False) -> dict[str, DataFrame]:
    f = Feeds(spark, feeds_dir)
    names = (*SILVER_FEEDS, RAW_PLAYER_FEED) if raw else SILVER_FEEDS
    return {n: getattr(f, n) for n in names}


def feed_unique_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Business keys that repeat in the feeds, with counts."""
    return build_feed_unique_keys(_feeds(spark, feeds_dir))


def feed_null_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Missing business and reference keys per feed column."""
    return build_feed_null_keys(_feeds(spark, feeds_dir))


def feed_accepted_seasons(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Season years outside the accepted range."""
    f = Feeds(spark, feeds_dir)
    return build_feed_accepted_seasons(f.partidas, f.torneios)


def feed_orphan_references(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """References between feeds that point to no parent row."""
    return build_feed_orphan_references(_feeds(spark, feeds_dir))


def duplicate_rows_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Exact repeated rows per feed."""
    return build_duplicate_rows_report(_feeds(spark, feeds_dir, raw=True))


def team_name_conflicts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Teams whose rows disagree on name or code."""
    return build_team_name_conflicts(Feeds(spark, feeds_dir).times)


def player_name_variants(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Event player ids seen under several spellings."""
    return build_player_name_variants(Feeds(spark, feeds_dir).eventos)
