-- Clean sheets and blanks per team and tournament edition (DuckDB, over partidas).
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
s AS (
    SELECT tournament_id, match_season_year, home_team_id AS team_id, home_team_goals AS gf, away_team_goals AS ga FROM p
    UNION ALL
    SELECT tournament_id, match_season_year, away_team_id, away_team_goals, home_team_goals FROM p
)
SELECT tournament_id, match_season_year, team_id, count(*) AS played,
       count(*) FILTER (WHERE ga = 0) AS clean_sheets, count(*) FILTER (WHERE gf = 0) AS failed_to_score
FROM s WHERE team_id IS NOT NULL
GROUP BY ALL
