-- Frequency of each final scoreline per tournament (DuckDB, over partidas).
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
p AS (SELECT * FROM m WHERE home_team_goals IS NOT NULL AND away_team_goals IS NOT NULL)
SELECT tournament_id, CAST(home_team_goals AS VARCHAR) || '-' || CAST(away_team_goals AS VARCHAR) AS scoreline,
       count(*) AS matches,
       count(*) / sum(count(*)) OVER (PARTITION BY tournament_id) AS share
FROM p
GROUP BY 1, 2
