-- One summary line per tournament edition (DuckDB, over partidas).
WITH m AS (
    SELECT * FROM partidas
    QUALIFY row_number() OVER (
        PARTITION BY match_id
        ORDER BY ingestion_date DESC NULLS LAST, tournament_id DESC NULLS LAST, home_team_id DESC NULLS LAST,
                 away_team_id DESC NULLS LAST, venue_id DESC NULLS LAST, match_date DESC NULLS LAST,
                 match_season_year DESC NULLS LAST, match_round DESC NULLS LAST, match_status DESC NULLS LAST,
                 match_referee DESC NULLS LAST, home_team_goals DESC NULLS LAST, away_team_goals DESC NULLS LAST,
                 home_team_halftime_goals DESC NULLS LAST, away_team_halftime_goals DESC NULLS LAST,
                 home_team_fulltime_goals DESC NULLS LAST, away_team_fulltime_goals DESC NULLS LAST,
                 is_finished DESC NULLS LAST) = 1
),
p AS (SELECT * FROM m WHERE home_team_goals IS NOT NULL AND away_team_goals IS NOT NULL),
t AS (
    SELECT tournament_id, match_season_year, count(DISTINCT team) AS teams
    FROM (SELECT tournament_id, match_season_year, home_team_id AS team FROM m
          UNION ALL SELECT tournament_id, match_season_year, away_team_id FROM m) s
    WHERE team IS NOT NULL
    GROUP BY ALL
),
a AS (
    SELECT tournament_id, match_season_year, count(*) AS matches,
           count(*) FILTER (WHERE home_team_goals IS NOT NULL AND away_team_goals IS NOT NULL) AS played,
           CAST(coalesce(sum(home_team_goals + away_team_goals), 0) AS BIGINT) AS goals,
           min(match_date) AS first_kickoff, max(match_date) AS last_kickoff
    FROM m
    GROUP BY ALL
)
SELECT a.tournament_id, a.match_season_year, a.matches, a.matches - a.played AS unplayed, a.goals,
       CASE WHEN a.played > 0 THEN a.goals / a.played END AS goals_per_match,
       coalesce(t.teams, 0) AS teams, a.first_kickoff, a.last_kickoff
FROM a LEFT JOIN t ON a.tournament_id IS NOT DISTINCT FROM t.tournament_id AND a.match_season_year IS NOT DISTINCT FROM t.match_season_year
