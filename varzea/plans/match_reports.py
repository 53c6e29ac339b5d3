"""Reports over the current matches: tables, runs, scorelines and schedules.

Every report starts from the current match rows (one per ``match_id``, the
latest load winning) and is a handful of aggregates and small windows.
Windows are only partitioned by a team within an edition (bounded by one
team's fixtures) or by an edition over per-team rows (bounded by the fixed team
table); rankings over matches use the histogram rank of
:func:`varzea.operators.relational.competition_rank`, which never puts a whole
edition into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varzea.functions.outcomes import both_scored, result_letter
from varzea.operators.relational import competition_rank, greatest_per_key, null_safe_join
from varzea.operators.sides import match_sides
from varzea.plans.common import current_events, current_matches, is_type
from varzea.sources.feeds import Feeds

EDITION = ["tournament_id", "match_season_year"]
DEFAULT_AS_OF = dt.datetime(2017, 7, 1, tzinfo=dt.timezone.utc)


def played_matches(matches: DataFrame) -> DataFrame:
    """Matches with both goal counts."""
    return matches.where(both_scored(F.col("home_team_goals"), F.col("away_team_goals")))


def _sides(matches: DataFrame, keep=("tournament_id", "match_season_year", "match_id", "match_date"), **kw) -> DataFrame:
    return match_sides(matches, keep=list(keep), **kw).withColumnRenamed("team", "team_id")


def team_records(matches: DataFrame, keys: list[str]) -> DataFrame:
    """Played, wins, draws, losses, goals and points per group of sides."""
    sides = _sides(matches)
    return sides.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(F.col("points") == 3, 1)).alias("wins"),
        F.count(F.when(F.col("points") == 1, 1)).alias("draws"),
        F.count(F.when(F.col("points") == 0, 1)).alias("losses"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
        F.sum("points").cast("bigint").alias("points"),
    )


def ranked_table(matches: DataFrame) -> DataFrame:
    """Per edition and team (NULL kept): record, difference, points and
    position (rank by points, wins, difference, goals for; ties share)."""
    table = team_records(matches, [*EDITION, "team_id"]).withColumn(
        "goal_difference", F.col("goals_for") - F.col("goals_against")
    )
    w = Window.partitionBy(*EDITION).orderBy(
        F.col("points").desc_nulls_last(), F.col("wins").desc_nulls_last(),
        F.col("goal_difference").desc_nulls_last(), F.col("goals_for").desc_nulls_last(),
    )
    return table.withColumn("position", F.rank().over(w).cast("int")).select(
        *EDITION, "team_id", "played", "wins", "draws", "losses", "goals_for", "goals_against",
        "goal_difference", "points", "position",
    )


def build_standings_as_of(matches: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The ranked table counting only matches kicked off by ``as_of``."""
    return ranked_table(matches.where(F.col("match_date") <= F.lit(as_of).cast("timestamp")))


def build_title_race(matches: DataFrame) -> DataFrame:
    """Table of finished matches with what is left to play, and who can still win the title.

    A match that is neither finished nor cancelled is left to play.  One aggregate gives the
    whole table; the windows after it rank the teams of an edition.
    """
    status = F.coalesce(F.trim("match_status"), F.lit(""))
    relevant = matches.where(status != "Match Cancelled").withColumn("finished", status == "Match Finished")
    finished = F.col("finished")

    def finished_sum(column: str) -> Column:
        return F.sum(F.when(finished, F.col(column))).cast("bigint")

    table = _sides(relevant, keep=(*EDITION, "finished")).groupBy(*EDITION, "team_id").agg(
        F.count(F.when(finished, 1)).alias("played"),
        F.count(F.when(finished & (F.col("points") == 3), 1)).alias("wins"),
        F.count(F.when(finished & (F.col("points") == 1), 1)).alias("draws"),
        F.count(F.when(finished & (F.col("points") == 0), 1)).alias("losses"),
        finished_sum("goals_for").alias("goals_for"),
        finished_sum("goals_against").alias("goals_against"),
        F.coalesce(finished_sum("points"), F.lit(0)).alias("points"),
        F.count(F.when(~finished, 1)).alias("remaining"),
    )
    edition = Window.partitionBy(*EDITION)
    # Matches without a known team are still left to play, so they are counted before those sides go.
    table = (
        table.withColumn("edition_remaining", F.sum("remaining").over(edition))
        .where(F.col("team_id").isNotNull())
        .withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
        .withColumn("max_points", F.col("points") + 3 * F.col("remaining"))
    )
    merits = edition.orderBy(*[F.desc_nulls_last(c) for c in ("points", "wins", "goal_difference", "goals_for")])
    by_team = edition.orderBy("team_id")
    rivals_can_reach = F.greatest(
        F.max("max_points").over(by_team.rowsBetween(Window.unboundedPreceding, -1)),
        F.max("max_points").over(by_team.rowsBetween(1, Window.unboundedFollowing)),
    )
    ranked = table.select(
        "*",
        F.rank().over(merits).cast("int").alias("position"),
        rivals_can_reach.alias("rivals_can_reach"),
        F.max("points").over(edition).alias("most_points"),
    )
    title = (
        F.when(F.col("edition_remaining") == 0, F.when(F.col("position") == 1, "won").otherwise("out"))
        .when(F.col("rivals_can_reach").isNull() | (F.col("points") > F.col("rivals_can_reach")), "won")
        .when(F.col("most_points") > F.col("max_points"), "out")
        .otherwise("open")
    )
    return ranked.select(
        *EDITION, "team_id", "played", "wins", "draws", "losses", "goals_for", "goals_against",
        "goal_difference", "points", "position", "remaining", "max_points", title.alias("title"),
    )


def build_home_away_standings(matches: DataFrame) -> DataFrame:
    sides = _sides(matches)
    out = sides.groupBy(*EDITION, "team_id", "side").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(F.col("points") == 3, 1)).alias("wins"),
        F.count(F.when(F.col("points") == 1, 1)).alias("draws"),
        F.count(F.when(F.col("points") == 0, 1)).alias("losses"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
    )
    return out.withColumn("points", 3 * F.col("wins") + F.col("draws"))


def build_points_progression(matches: DataFrame) -> DataFrame:
    sides = _sides(matches).where(F.col("team_id").isNotNull())
    order = Window.partitionBy(*EDITION, "team_id").orderBy(F.col("match_date").asc_nulls_first(), "match_id")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    diff = F.coalesce(F.col("goals_for") - F.col("goals_against"), F.lit(0))
    return sides.select(
        *EDITION, "team_id", "match_id", "match_date",
        F.row_number().over(order).cast("int").alias("matchday"),
        F.col("points").cast("int").alias("points"),
        F.sum("points").over(running).cast("bigint").alias("cumulative_points"),
        F.sum(diff).over(running).cast("bigint").alias("cumulative_goal_difference"),
    )


def build_season_position_history(matches: DataFrame) -> DataFrame:
    table = ranked_table(matches).where(F.col("team_id").isNotNull())
    w = Window.partitionBy("tournament_id", "team_id").orderBy("match_season_year")
    prev = table.select(
        "tournament_id", "team_id", "match_season_year", "position",
        F.lag("match_season_year").over(w).alias("previous_season"),
        F.lag("position").over(w).alias("previous_position"),
    )
    return prev.withColumn("change", (F.col("previous_position") - F.col("position")).cast("int"))


def build_unbeaten_streaks(matches: DataFrame) -> DataFrame:
    """Longest and current runs: each match knows how many matches ago the last loss
    (or the last match not won) was, so one window and one aggregate are enough."""
    sides = _sides(played_matches(matches)).where(F.col("team_id").isNotNull())
    keys = [*EDITION, "team_id"]
    in_order = Window.partitionBy(*keys).orderBy(F.col("match_date").asc_nulls_first(), "match_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = sides.select(*keys, "match_date", "match_id", "points", F.row_number().over(in_order).alias("n"))

    def since_last(ended: Column) -> Column:
        return F.col("n") - F.coalesce(F.max(F.when(ended, F.col("n"))).over(so_far), F.lit(0))

    runs = numbered.select(
        *keys, "n", since_last(F.col("points") == 0).alias("unbeaten"), since_last(F.col("points") != 3).alias("winning")
    )
    return runs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("played"),
        F.max("unbeaten").alias("longest_unbeaten"),
        F.max("winning").alias("longest_winning"),
        F.max_by("unbeaten", "n").alias("current_unbeaten"),
    )


def _share_within(df: DataFrame, partition: list[str], count_col: str, share_col: str = "share") -> DataFrame:
    """Add ``count / total of the partition``; ``df`` is already aggregated and small per partition."""
    return df.withColumn(share_col, F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*partition)))


def build_halftime_fulltime_matrix(matches: DataFrame) -> DataFrame:
    m = matches.where(
        both_scored(F.col("home_team_goals"), F.col("away_team_goals"))
        & both_scored(F.col("home_team_halftime_goals"), F.col("away_team_halftime_goals"))
    )
    counts = m.groupBy(
        "tournament_id",
        result_letter(F.col("home_team_halftime_goals"), F.col("away_team_halftime_goals")).alias("halftime"),
        result_letter(F.col("home_team_goals"), F.col("away_team_goals")).alias("fulltime"),
    ).agg(F.count(F.lit(1)).alias("matches"))
    return _share_within(counts, ["tournament_id"], "matches")


def build_comeback_wins(matches: DataFrame) -> DataFrame:
    m = matches.where(
        both_scored(F.col("home_team_goals"), F.col("away_team_goals"))
        & both_scored(F.col("home_team_halftime_goals"), F.col("away_team_halftime_goals"))
    )
    sides = _sides(m, keep=["match_id", *EDITION], with_halftime=True)
    won = sides.where((F.col("halftime_for") < F.col("halftime_against")) & (F.col("goals_for") > F.col("goals_against")))
    return won.select(
        "match_id", *EDITION, "team_id",
        F.col("halftime_for").cast("int"), F.col("halftime_against").cast("int"),
        F.col("goals_for").cast("int"), F.col("goals_against").cast("int"),
    )


def build_scoreline_frequency(matches: DataFrame) -> DataFrame:
    played = played_matches(matches)
    counts = played.groupBy(
        "tournament_id",
        F.concat_ws("-", F.col("home_team_goals").cast("string"), F.col("away_team_goals").cast("string")).alias("scoreline"),
    ).agg(F.count(F.lit(1)).alias("matches"))
    return _share_within(counts, ["tournament_id"], "matches")


def build_home_advantage(matches: DataFrame) -> DataFrame:
    played = played_matches(matches)
    h, a = F.col("home_team_goals"), F.col("away_team_goals")
    out = played.groupBy(*EDITION).agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(h > a, 1)).alias("__hw"),
        F.count(F.when(h == a, 1)).alias("__d"),
        F.count(F.when(h < a, 1)).alias("__aw"),
        F.avg(h).alias("avg_home_goals"),
        F.avg(a).alias("avg_away_goals"),
    )
    return out.select(
        *EDITION, "played",
        (F.col("__hw") / F.col("played")).alias("home_win_rate"),
        (F.col("__d") / F.col("played")).alias("draw_rate"),
        (F.col("__aw") / F.col("played")).alias("away_win_rate"),
        "avg_home_goals", "avg_away_goals",
    )


def build_season_summary(matches: DataFrame) -> DataFrame:
    is_played = both_scored(F.col("home_team_goals"), F.col("away_team_goals"))
    per_match = matches.groupBy(*EDITION).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(is_played, 1)).alias("__played"),
        F.sum(F.when(is_played, F.col("home_team_goals") + F.col("away_team_goals"))).cast("bigint").alias("goals"),
        F.min("match_date").alias("first_kickoff"),
        F.max("match_date").alias("last_kickoff"),
    )
    teams = (
        matches.select(*EDITION, F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
        .where(F.col("team_id").isNotNull())
        .groupBy(*EDITION)
        .agg(F.countDistinct("team_id").alias("teams"))
    )
    out = null_safe_join(per_match, teams, EDITION, "left")
    return out.select(
        *EDITION, "matches",
        (F.col("matches") - F.col("__played")).alias("unplayed"),
        F.coalesce(F.col("goals"), F.lit(0)).cast("bigint").alias("goals"),
        F.when(F.col("__played") > 0, F.col("goals") / F.col("__played")).alias("goals_per_match"),
        F.coalesce(F.col("teams"), F.lit(0)).cast("bigint").alias("teams"),
        "first_kickoff", "last_kickoff",
    )


def build_biggest_margins(matches: DataFrame, k: int = 5) -> DataFrame:
    played = played_matches(matches).select(
        *EDITION, "match_id", "home_team_id", "away_team_id", "home_team_goals", "away_team_goals",
        F.abs(F.col("home_team_goals") - F.col("away_team_goals")).cast("int").alias("margin"),
    )
    ranked = competition_rank(played, EDITION, "margin").where(F.col("rank") <= k)
    return ranked.select(
        *EDITION, "match_id", "home_team_id", "away_team_id", "home_team_goals", "away_team_goals", "margin", "rank"
    )


def build_clean_sheets(matches: DataFrame) -> DataFrame:
    sides = _sides(played_matches(matches)).where(F.col("team_id").isNotNull())
    return sides.groupBy(*EDITION, "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(F.col("goals_against") == 0, 1)).alias("clean_sheets"),
        F.count(F.when(F.col("goals_for") == 0, 1)).alias("failed_to_score"),
    )


def build_head_to_head(matches: DataFrame) -> DataFrame:
    m = played_matches(matches).where(
        F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull() & (F.col("home_team_id") != F.col("away_team_id"))
    )
    home_is_a = F.col("home_team_id") < F.col("away_team_id")
    a_goals = F.when(home_is_a, F.col("home_team_goals")).otherwise(F.col("away_team_goals"))
    b_goals = F.when(home_is_a, F.col("away_team_goals")).otherwise(F.col("home_team_goals"))
    pairs = m.select(
        F.least("home_team_id", "away_team_id").alias("team_a"),
        F.greatest("home_team_id", "away_team_id").alias("team_b"),
        a_goals.alias("ga"), b_goals.alias("gb"),
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(F.col("ga") > F.col("gb"), 1)).alias("team_a_wins"),
        F.count(F.when(F.col("ga") < F.col("gb"), 1)).alias("team_b_wins"),
        F.count(F.when(F.col("ga") == F.col("gb"), 1)).alias("draws"),
        F.sum("ga").cast("bigint").alias("team_a_goals"),
        F.sum("gb").cast("bigint").alias("team_b_goals"),
    )


def build_referee_stats(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Cards are counted per match first (partial aggregation), so the join to
    matches carries one row per match, not one per event."""
    refs = matches.select(
        "match_id", "match_season_year", F.trim("match_referee").alias("referee"),
        "home_team_goals", "away_team_goals",
    ).where(F.col("referee").isNotNull())
    cards = (
        events.where(is_type("event_type", "card"))
        .groupBy(F.col("match_src_id").alias("match_id"))
        .agg(F.count(F.lit(1)).alias("__cards"))
    )
    h, a = F.col("home_team_goals"), F.col("away_team_goals")
    joined = refs.join(cards, "match_id", "left")
    out = joined.groupBy("referee", "match_season_year").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(h.isNotNull() & a.isNotNull() & (h > a), 1)).alias("home_wins"),
        F.count(F.when(h.isNotNull() & a.isNotNull() & (h == a), 1)).alias("draws"),
        F.count(F.when(h.isNotNull() & a.isNotNull() & (h < a), 1)).alias("away_wins"),
        F.coalesce(F.sum("__cards"), F.lit(0)).cast("bigint").alias("cards"),
    )
    return out.withColumn("cards_per_match", F.col("cards") / F.col("matches"))


def build_same_day_fixtures(matches: DataFrame) -> DataFrame:
    sides = _sides(matches.where(F.col("match_date").isNotNull())).where(F.col("team_id").isNotNull())
    grouped = sides.groupBy("tournament_id", "team_id", F.to_date("match_date").alias("match_day")).agg(
        F.count(F.lit(1)).alias("matches"), F.sort_array(F.collect_list("match_id")).alias("match_ids")
    )
    return grouped.where(F.col("matches") >= 2)


def build_matches_outside_season(matches: DataFrame, torneios: DataFrame) -> DataFrame:
    editions = torneios.groupBy(
        "tournament_id", F.col("season_year").alias("match_season_year")
    ).agg(F.min("season_start").alias("season_start"), F.max("season_end").alias("season_end"))
    m = matches.where(F.col("match_date").isNotNull()).select(
        "match_id", *EDITION, F.to_date("match_date").alias("kickoff_date")
    )
    has_edition = F.col("__found")
    joined = m.join(editions.withColumn("__found", F.lit(True)), EDITION, "left")
    problem = (
        F.when(has_edition.isNull(), F.lit("no edition"))
        .when(F.col("kickoff_date") < F.col("season_start"), F.lit("before start"))
        .when(F.col("kickoff_date") > F.col("season_end"), F.lit("after end"))
    )
    out = joined.select("match_id", *EDITION, "kickoff_date", "season_start", "season_end", problem.alias("problem"))
    return out.where(F.col("problem").isNotNull())


def build_venue_usage(matches: DataFrame, estadios: DataFrame) -> DataFrame:
    usage = matches.where(F.col("venue_id").isNotNull()).groupBy("venue_id", "match_season_year").agg(
        F.count(F.lit(1)).alias("matches"), F.countDistinct("home_team_id").alias("home_teams")
    )
    stadiums = estadios.where(F.col("stadium_id").isNotNull()).groupBy(F.col("stadium_id").alias("venue_id")).agg(
        F.max("stadium_name").alias("stadium_name"), F.max("stadium_capacity").alias("capacity")
    )
    return usage.join(stadiums, "venue_id", "left")


def build_match_star_join(matches: DataFrame, times: DataFrame, estadios: DataFrame, torneios: DataFrame) -> DataFrame:
    """Names resolved through one-row-per-id lookups, so no match repeats."""
    teams = greatest_per_key(times, "team_id", "team_name")
    home = teams.select(F.col("team_id").alias("home_team_id"), F.col("team_name").alias("home_team_name"))
    away = teams.select(F.col("team_id").alias("away_team_id"), F.col("team_name").alias("away_team_name"))
    stadium = greatest_per_key(estadios, "stadium_id", "stadium_name").withColumnRenamed("stadium_id", "venue_id")
    editions = torneios.groupBy("tournament_id", F.col("season_year").alias("match_season_year")).agg(
        F.max("tournament_name").alias("tournament_name")
    )
    out = (
        matches.join(home, "home_team_id", "left")
        .join(away, "away_team_id", "left")
        .join(stadium, "venue_id", "left")
        .join(editions, EDITION, "left")
    )
    return out.select(
        "match_id", "match_date", "match_season_year", "tournament_name", "home_team_name", "away_team_name",
        "stadium_name", "home_team_goals", "away_team_goals", "match_status",
    )


# ---- jobs over a feed folder -------------------------------------------------


def _matches(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return current_matches(Feeds(spark, feeds_dir).partidas)


def home_away_standings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """League record split into home and away per edition and team."""
    return build_home_away_standings(_matches(spark, feeds_dir))


def standings_as_of_date(spark: SparkSession, feeds_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """League tables as they stood at ``as_of``."""
    return build_standings_as_of(_matches(spark, feeds_dir), as_of)


def title_race(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """League tables of finished matches with the points still reachable and the state of the title."""
    return build_title_race(_matches(spark, feeds_dir))


def points_progression(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Running points and goal difference per team, match by match."""
    return build_points_progression(_matches(spark, feeds_dir))


def season_position_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Final position per season next to the previous season's."""
    return build_season_position_history(_matches(spark, feeds_dir))


def unbeaten_streaks(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Longest unbeaten and winning runs per team and edition."""
    return build_unbeaten_streaks(_matches(spark, feeds_dir))


def halftime_fulltime_matrix(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Half-time to full-time result transitions per tournament."""
    return build_halftime_fulltime_matrix(_matches(spark, feeds_dir))


def comeback_wins(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Matches won by the side trailing at half-time."""
    return build_comeback_wins(_matches(spark, feeds_dir))


def scoreline_frequency(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Frequency of each final scoreline per tournament."""
    return build_scoreline_frequency(_matches(spark, feeds_dir))


def home_advantage(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Home, draw and away rates and average goals per edition."""
    return build_home_advantage(_matches(spark, feeds_dir))


def season_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One summary line per edition."""
    return build_season_summary(_matches(spark, feeds_dir))


def biggest_margins(spark: SparkSession, feeds_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` most one-sided results per edition, ties kept."""
    return build_biggest_margins(_matches(spark, feeds_dir), k)


def clean_sheets(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Clean sheets and blanks per team and edition."""
    return build_clean_sheets(_matches(spark, feeds_dir))


def head_to_head(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """All-time record of every pair of teams that met."""
    return build_head_to_head(_matches(spark, feeds_dir))


def referee_stats(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Matches, results and cards per referee and season."""
    f = Feeds(spark, feeds_dir)
    return build_referee_stats(current_matches(f.partidas), current_events(f.eventos))


def same_day_fixtures(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Teams playing more than once on one day in one tournament."""
    return build_same_day_fixtures(_matches(spark, feeds_dir))


def matches_outside_season(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Matches kicked off outside their edition's season window."""
    f = Feeds(spark, feeds_dir)
    return build_matches_outside_season(current_matches(f.partidas), f.torneios)


def venue_usage(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Matches and home teams per stadium and season."""
    f = Feeds(spark, feeds_dir)
    return build_venue_usage(current_matches(f.partidas), f.estadios)


def match_star_join(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Readable match list with team, stadium and tournament names."""
    f = Feeds(spark, feeds_dir)
    return build_match_star_join(current_matches(f.partidas), f.times, f.estadios, f.torneios)
