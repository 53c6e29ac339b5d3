-- All-time record of every pair of teams that met (DuckDB, over partidas).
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
q AS (
    SELECT least(home_team_id, away_team_id) AS team_a, greatest(home_team_id, away_team_id) AS team_b,
           CASE WHEN home_team_id < away_team_id THEN home_team_goals ELSE away_team_goals END AS ga,
           CASE WHEN home_team_id < away_team_id THEN away_team_goals ELSE home_team_goals END AS gb
    FROM p
    WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL AND home_team_id <> away_team_id
)
SELECT team_a, team_b, count(*) AS matches,
       count(*) FILTER (WHERE ga > gb) AS team_a_wins,
       count(*) FILTER (WHERE ga < gb) AS team_b_wins,
       count(*) FILTER (WHERE ga = gb) AS draws,
       CAST(sum(ga) AS BIGINT) AS team_a_goals, CAST(sum(gb) AS BIGINT) AS team_b_goals
FROM q
GROUP BY ALL
