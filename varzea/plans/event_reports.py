"""Reports over in-match events: scorers, discipline, timing and coverage.

Events are the largest feed and carry a hot player id (about a tenth of all
events).  Every per-player aggregate here is a hash aggregate with map-side
partial aggregation, so the hot id costs one partial row per task; joins
against per-player lookups are made after that pre-aggregation where the
report allows it, and otherwise rely on adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varzea.functions.cleaning import is_plain_digits
from varzea.functions.outcomes import both_scored
from varzea.operators.relational import competition_rank, dealt_by, greatest_per_key, null_safe_join, spread_lookup
from varzea.operators.sides import match_sides
from varzea.plans.common import (
    GOAL_DETAILS,
    SCORED_DETAILS,
    current_events,
    current_matches,
    goal_events,
    is_type,
    warehouse_store,
    with_match_context,
)
from varzea.plans.match_reports import EDITION, played_matches, ranked_table
from varzea.sources.feeds import Feeds

YELLOW = ("Yellow Card",)
RED = ("Red Card", "Second Yellow card")

# Fifteen-minute bands of the regular ninety minutes; stoppage time stays in
# the band of the minute it extends.
MINUTE_BANDS = (("01-15", 1, 15), ("16-30", 16, 30), ("31-45", 31, 45), ("46-60", 46, 60), ("61-75", 61, 75), ("76-90", 76, 90))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def build_top_scorers(events: DataFrame, matches: DataFrame, k: int = 10) -> DataFrame:
    goals = with_match_context(goal_events(events), matches).where(F.col("player_id").isNotNull())
    counts = goals.groupBy(*EDITION, "player_id").agg(
        F.count(F.lit(1)).alias("goals"), F.max("player_name").alias("player_name")
    )
    ranked = competition_rank(counts, EDITION, "goals").where(F.col("rank") <= k)
    return ranked.select(*EDITION, "player_id", "player_name", "goals", "rank")


def build_assist_leaders(events: DataFrame, matches: DataFrame, k: int = 10) -> DataFrame:
    goals = with_match_context(goal_events(events), matches).where(F.col("assist_player_id").isNotNull())
    counts = goals.groupBy(*EDITION, "assist_player_id").agg(
        F.count(F.lit(1)).alias("assists"), F.max("assist_player_name").alias("assist_name")
    )
    ranked = competition_rank(counts, EDITION, "assists").where(F.col("rank") <= k)
    return ranked.select(*EDITION, "assist_player_id", "assist_name", "assists", "rank")


def _summed(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Counts of two tables side by side, 0 where a table lacks the key; a NULL season is a key like any other."""
    both = left.unionByName(right, allowMissingColumns=True)
    counts = [c for c in both.columns if c not in keys]
    return both.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def build_player_season_stats(events: DataFrame, matches: DataFrame) -> DataFrame:
    ev = with_match_context(events, matches, columns=("match_season_year",))
    is_goal = is_type("event_type", "goal") & F.col("event_detail").isin(*SCORED_DETAILS)
    is_card = is_type("event_type", "card")
    own = ev.where(F.col("player_id").isNotNull()).groupBy("player_id", "match_season_year").agg(
        F.countDistinct("match_src_id").alias("matches"),
        _count_if(is_goal).alias("goals"),
        _count_if(is_card & F.col("event_detail").isin(*YELLOW)).alias("yellow_cards"),
        _count_if(is_card & F.col("event_detail").isin(*RED)).alias("red_cards"),
        _count_if(is_type("event_type", "subst")).alias("substitutions"),
    )
    assists = (
        ev.where(is_goal & F.col("assist_player_id").isNotNull())
        .groupBy(F.col("assist_player_id").alias("player_id"), "match_season_year")
        .agg(F.count(F.lit(1)).alias("assists"))
    )
    return _summed(own, assists, ["player_id", "match_season_year"]).select(
        "player_id", "match_season_year", "matches", "goals", "assists", "yellow_cards", "red_cards", "substitutions"
    )


def build_team_discipline(events: DataFrame, matches: DataFrame) -> DataFrame:
    cards = with_match_context(events.where(is_type("event_type", "card")), matches, columns=("match_season_year",))
    card_counts = cards.where(F.col("team_id").isNotNull()).groupBy("team_id", "match_season_year").agg(
        _count_if(F.col("event_detail").isin(*YELLOW)).alias("yellow_cards"),
        _count_if(F.col("event_detail").isin(*RED)).alias("red_cards"),
    )
    sides = match_sides(played_matches(matches), keep=["match_season_year"]).withColumnRenamed("team", "team_id")
    played = sides.where(F.col("team_id").isNotNull()).groupBy("team_id", "match_season_year").agg(
        F.count(F.lit(1)).alias("played")
    )
    return _summed(card_counts, played, ["team_id", "match_season_year"]).withColumn(
        "cards_per_match",
        F.when(F.col("played") > 0, (F.col("yellow_cards") + F.col("red_cards")) / F.col("played")),
    )


def minute_band(minute: Column) -> Column:
    expr = None
    for label, lo, hi in MINUTE_BANDS:
        cond = (minute >= lo) & (minute <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def build_goals_by_minute_band(events: DataFrame, matches: DataFrame) -> DataFrame:
    goals = with_match_context(goal_events(events, GOAL_DETAILS), matches, columns=("tournament_id",))
    banded = goals.select("tournament_id", minute_band(F.col("minute")).alias("band")).where(F.col("band").isNotNull())
    counts = banded.groupBy("tournament_id", "band").agg(F.count(F.lit(1)).alias("goals"))
    return counts.withColumn("share", F.col("goals") / F.sum("goals").over(Window.partitionBy("tournament_id")))


def build_penalty_outcomes(events: DataFrame, matches: DataFrame) -> DataFrame:
    goals = with_match_context(events.where(is_type("event_type", "goal")), matches)
    out = goals.groupBy(*EDITION).agg(
        _count_if(F.col("event_detail") == "Penalty").alias("scored"),
        _count_if(F.col("event_detail") == "Missed Penalty").alias("missed"),
    ).where((F.col("scored") + F.col("missed")) > 0)
    return out.withColumn("conversion", F.col("scored") / (F.col("scored") + F.col("missed")))


def build_var_decisions(events: DataFrame, matches: DataFrame) -> DataFrame:
    var = with_match_context(events.where(is_type("event_type", "var")), matches)
    return var.groupBy(*EDITION, "event_detail").agg(
        F.count(F.lit(1)).alias("decisions"), F.countDistinct("match_src_id").alias("matches")
    )


def build_substitution_timing(events: DataFrame, matches: DataFrame) -> DataFrame:
    subs = with_match_context(events.where(is_type("event_type", "subst")), matches)
    out = subs.groupBy(*EDITION).agg(
        F.count(F.lit(1)).alias("substitutions"),
        F.avg("match_minute_abs").alias("mean_minute"),
        _count_if(F.col("match_minute_abs") < 60).alias("__early"),
    )
    return out.select(*EDITION, "substitutions", "mean_minute", (F.col("__early") / F.col("substitutions")).alias("share_before_60"))


def build_first_goal_outcomes(events: DataFrame, matches: DataFrame) -> DataFrame:
    """The first goal of a match is the least (minute, event id); one partial
    aggregate per match finds it without sorting the match's events."""
    goals = goal_events(events, GOAL_DETAILS)
    first = goals.groupBy(F.col("match_src_id").alias("match_id")).agg(
        F.min(F.struct("match_minute_abs", "event_sk", "team_id")).alias("__first")
    )
    played = played_matches(matches).select(
        "match_id", "tournament_id", "home_team_id", "away_team_id", "home_team_goals", "away_team_goals"
    )
    j = played.join(first, "match_id").withColumn("__team", F.col("__first.team_id"))
    home = F.col("__team") == F.col("home_team_id")
    away = F.col("__team") == F.col("away_team_id")
    j = j.where(home | away)
    gf = F.when(home, F.col("home_team_goals")).otherwise(F.col("away_team_goals"))
    ga = F.when(home, F.col("away_team_goals")).otherwise(F.col("home_team_goals"))
    return j.groupBy("tournament_id").agg(
        F.count(F.lit(1)).alias("matches"),
        _count_if(gf > ga).alias("first_scorer_wins"),
        _count_if(gf == ga).alias("first_scorer_draws"),
        _count_if(gf < ga).alias("first_scorer_losses"),
    )


def build_event_score_mismatch(events: DataFrame, matches: DataFrame) -> DataFrame:
    per_team = goal_events(events, GOAL_DETAILS).groupBy("match_src_id", "team_id").agg(F.count(F.lit(1)).alias("n"))
    played = played_matches(matches).select("match_id", "home_team_id", "away_team_id", "home_team_goals", "away_team_goals")
    j = played.join(per_team, played["match_id"] == per_team["match_src_id"], "left")
    per_match = j.groupBy("match_id", "home_team_goals", "away_team_goals").agg(
        F.coalesce(F.sum(F.when(F.col("team_id") == F.col("home_team_id"), F.col("n"))), F.lit(0)).cast("bigint").alias("home_goal_events"),
        F.coalesce(F.sum(F.when(F.col("team_id") == F.col("away_team_id"), F.col("n"))), F.lit(0)).cast("bigint").alias("away_goal_events"),
    )
    return per_match.where(
        (F.col("home_goal_events") != F.col("home_team_goals")) | (F.col("away_goal_events") != F.col("away_team_goals"))
    )


def build_time_in_lead(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Minutes ahead, level and behind per edition and team, over ninety minutes a match.

    Goals count from the end of their minute, those in stoppage time from the minute it
    extends.  Goals without a minute or of a third team change nothing.  Goals are netted
    per minute first, so a match has at most 91 rows in the window.
    """
    pitch = ["match_id", *EDITION, "home_team_id", "away_team_id"]
    played = played_matches(matches).where(F.col("home_team_id") != F.col("away_team_id")).select(*pitch)
    goals = goal_events(events, GOAL_DETAILS).where(F.col("minute").isNotNull()).select(
        F.col("match_src_id").alias("match_id"), "team_id",
        F.greatest(F.lit(0), F.least(F.lit(90), F.col("minute"))).alias("minute"),
    )
    lead = F.when(F.col("team_id") == F.col("home_team_id"), 1).when(F.col("team_id") == F.col("away_team_id"), -1)
    changes = played.join(goals, "match_id", "left").groupBy(*pitch, "minute").agg(
        F.coalesce(F.sum(lead), F.lit(0)).alias("change")
    )
    in_order = Window.partitionBy("match_id").orderBy("minute")
    periods = changes.select(
        *pitch,
        F.sum("change").over(in_order).alias("lead"),
        (F.lead("minute", 1, 90).over(in_order) - F.col("minute")).alias("minutes"),
    )
    per_match = periods.groupBy(*pitch).agg(
        F.coalesce(F.sum(F.when(F.col("lead") > 0, F.col("minutes"))), F.lit(0)).alias("home"),
        F.coalesce(F.sum(F.when(F.col("lead") < 0, F.col("minutes"))), F.lit(0)).alias("away"),
    )
    sides = per_match.select(*EDITION, F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home").alias("ahead"), F.col("away").alias("behind")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away").alias("ahead"), F.col("home").alias("behind")),
    )))
    return sides.groupBy(*EDITION, "team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("ahead").alias("minutes_ahead"),
        F.sum(90 - F.col("ahead") - F.col("behind")).alias("minutes_level"),
        F.sum("behind").alias("minutes_behind"),
    )


def build_player_team_spells(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Events are counted per match first, which leaves one row per match, player and team."""
    named = events.where(F.col("player_id").isNotNull() & F.col("team_id").isNotNull()).select("match_src_id", "player_id", "team_id")
    per_match = dealt_by(named, "match_src_id").groupBy("match_src_id", "player_id", "team_id").agg(
        F.count(F.lit(1)).alias("events")
    )
    ev = with_match_context(per_match, matches, columns=("match_season_year", "match_date"))
    return ev.groupBy("player_id", "match_season_year", "team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("events").alias("events"),
        F.min("match_date").alias("first_kickoff"),
        F.max("match_date").alias("last_kickoff"),
    )


def build_event_star_join(events: DataFrame, matches: DataFrame, jogadores: DataFrame, times: DataFrame) -> DataFrame:
    """Names from one-row-per-id lookups, so events never repeat."""
    ctx = matches.select(F.col("match_id").alias("match_src_id"), "match_date", "match_season_year")
    teams = greatest_per_key(times, "team_id", "team_name")
    players = greatest_per_key(
        jogadores.select(F.col("player_id").cast("string").alias("pid"), "player_name"), "pid", "player_name"
    )
    scorer = players.select(F.col("pid").alias("player_id"), "player_name")
    assist = players.select(F.col("pid").alias("assist_player_id"), F.col("player_name").alias("assist_name"))
    ev = events.select(
        "event_sk", "match_src_id", "team_id", "player_id", "assist_player_id", "minute", "match_minute_abs",
        "event_type", "event_detail",
    )
    out = ev.join(ctx, "match_src_id", "left").join(teams, "team_id", "left")
    out = spread_lookup(out, scorer, "player_id", "event_sk")  # one id can hold a tenth of the events
    out = spread_lookup(out, assist, "assist_player_id", "event_sk")  # most events have no assist
    return out.select(
        "event_sk", "match_src_id", "match_date", "match_season_year", "team_name", "player_name", "assist_name",
        "minute", "match_minute_abs", "event_type", "event_detail",
    )


def build_orphan_events(events: DataFrame, partidas: DataFrame) -> DataFrame:
    known = partidas.select(F.col("match_id").alias("match_src_id")).distinct()
    return events.join(known, "match_src_id", "left_anti").select("event_sk", "match_src_id", "event_type", "ingestion_date")


def build_late_events(events: DataFrame) -> DataFrame:
    first = events.groupBy("match_src_id").agg(F.min("ingestion_date").alias("first_load"))
    j = events.where(F.col("ingestion_date").isNotNull()).join(first, "match_src_id")
    late = j.where(F.col("ingestion_date") > F.col("first_load") + F.expr("INTERVAL 7 DAYS"))
    micros = F.unix_micros("ingestion_date") - F.unix_micros("first_load")
    return late.select(
        "event_sk", "match_src_id", "ingestion_date", "first_load",
        F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("days_late"),
    )


def build_player_registry_coverage(events: DataFrame, matches: DataFrame, jogadores: DataFrame) -> DataFrame:
    """References are counted per (season, id text) first, so the hot player id
    reaches the registry lookup as one row per season."""
    ev = with_match_context(events, matches, columns=("match_season_year",))
    refs = ev.select(
        "match_season_year",
        F.inline(F.array(
            F.struct(F.lit("player").alias("kind"), F.col("player_id").alias("ref")),
            F.struct(F.lit("assist").alias("kind"), F.col("assist_player_id").alias("ref")),
        )),
    ).where((F.col("kind") == "player") | F.col("ref").isNotNull())
    counted = refs.groupBy("match_season_year", "ref").agg(F.count(F.lit(1)).alias("n"))
    registry = jogadores.where(F.col("player_id").isNotNull()).select(
        F.col("player_id").cast("string").alias("ref")
    ).distinct().withColumn("__known", F.lit(True))
    j = counted.join(registry, "ref", "left")
    status = (
        F.when(F.col("ref").isNull(), F.lit("missing"))
        .when(F.col("__known"), F.lit("registered"))
        .when(is_plain_digits(F.col("ref")), F.lit("numeric unregistered"))
        .otherwise(F.lit("malformed"))
    )
    out = j.groupBy("match_season_year", status.alias("status")).agg(F.sum("n").cast("bigint").alias("refs"))
    return out.withColumn("share", F.col("refs") / F.sum("refs").over(Window.partitionBy("match_season_year")))


def build_team_season_dashboard(events: DataFrame, matches: DataFrame) -> DataFrame:
    keys = [*EDITION, "team_id"]
    table = ranked_table(matches).where(F.col("team_id").isNotNull()).select(
        *keys, "position", "points", "played", "goal_difference"
    )
    sides = match_sides(matches, keep=EDITION).withColumnRenamed("team", "team_id").where(F.col("team_id").isNotNull())
    split = sides.groupBy(*keys).agg(
        F.sum(F.when(F.col("side") == "home", F.col("points")).otherwise(0)).cast("bigint").alias("home_points"),
        F.sum(F.when(F.col("side") == "away", F.col("points")).otherwise(0)).cast("bigint").alias("away_points"),
    )
    discipline = build_team_discipline(events, matches).select(
        F.col("team_id"), "match_season_year", "yellow_cards", "red_cards"
    )
    goals = with_match_context(goal_events(events), matches).where(
        F.col("player_id").isNotNull() & F.col("team_id").isNotNull()
    )
    per_player = goals.groupBy(*keys, "player_id").agg(F.count(F.lit(1)).alias("g"))
    w = Window.partitionBy(*keys).orderBy(F.col("g").desc(), F.col("player_id").asc())
    best = per_player.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).select(
        *keys, F.col("player_id").alias("top_scorer"), F.col("g").alias("top_scorer_goals")
    )
    out = null_safe_join(table, split, keys, "left")
    out = null_safe_join(out, discipline, ["team_id", "match_season_year"], "left")
    out = null_safe_join(out, best, keys, "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        *keys, "position", "points", "played", "goal_difference",
        F.coalesce("home_points", zero).alias("home_points"),
        F.coalesce("away_points", zero).alias("away_points"),
        F.coalesce("yellow_cards", zero).alias("yellow_cards"),
        F.coalesce("red_cards", zero).alias("red_cards"),
        "top_scorer",
        F.coalesce("top_scorer_goals", zero).alias("top_scorer_goals"),
    )


# ---- jobs over a feed folder -------------------------------------------------


def _current(spark: SparkSession, feeds_dir: str) -> tuple[DataFrame, DataFrame]:
    f = Feeds(spark, feeds_dir)
    return current_events(f.eventos), current_matches(f.partidas)


def top_scorers(spark: SparkSession, feeds_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` goal scorers per edition, ties kept."""
    return build_top_scorers(*_current(spark, feeds_dir), k)


def assist_leaders(spark: SparkSession, feeds_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` assist providers per edition, ties kept."""
    return build_assist_leaders(*_current(spark, feeds_dir), k)


def player_season_stats(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Matches, goals, assists, cards and substitutions per player and season."""
    return build_player_season_stats(*_current(spark, feeds_dir))


def team_discipline(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Cards per team and season, and cards per played match."""
    return build_team_discipline(*_current(spark, feeds_dir))


def goals_by_minute_band(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Goals per tournament in six fifteen-minute bands."""
    return build_goals_by_minute_band(*_current(spark, feeds_dir))


def penalty_outcomes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Penalties scored, missed and converted per edition."""
    return build_penalty_outcomes(*_current(spark, feeds_dir))


def var_decisions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Video-review decisions per edition and decision type."""
    return build_var_decisions(*_current(spark, feeds_dir))


def substitution_timing(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Substitution counts and timing per edition."""
    return build_substitution_timing(*_current(spark, feeds_dir))


def first_goal_outcomes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How teams that score first end up, per tournament."""
    return build_first_goal_outcomes(*_current(spark, feeds_dir))


def event_score_mismatch(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Played matches whose goal events disagree with the score."""
    return build_event_score_mismatch(*_current(spark, feeds_dir))


def time_in_lead(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Minutes each team spent ahead, level and behind per edition."""
    return build_time_in_lead(*_current(spark, feeds_dir))


def player_team_spells(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Teams each player appeared for per season, with first and last kick-off."""
    return build_player_team_spells(*_current(spark, feeds_dir))


def event_star_join(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Readable event list with player, assist, team and match context."""
    f = Feeds(spark, feeds_dir)
    return build_event_star_join(current_events(f.eventos), current_matches(f.partidas), f.jogadores, f.times)


def orphan_events(spark: SparkSession, feeds_dir: str, warehouse: str | None = None) -> DataFrame:
    """Events pointing to unknown matches, written aside for reprocessing."""
    f = Feeds(spark, feeds_dir)
    orphans = build_orphan_events(current_events(f.eventos), f.partidas)
    return warehouse_store(spark, warehouse).write(orphans, "orphan_events")


def late_events(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Events arriving more than a week after their match's first event load."""
    return build_late_events(current_events(Feeds(spark, feeds_dir).eventos))


def player_registry_coverage(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Share of event player references resolving to the registry, per season."""
    f = Feeds(spark, feeds_dir)
    return build_player_registry_coverage(current_events(f.eventos), current_matches(f.partidas), f.jogadores)


def team_season_dashboard(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One wide row per team and edition for dashboards."""
    return build_team_season_dashboard(*_current(spark, feeds_dir))
