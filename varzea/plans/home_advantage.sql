-- Home, draw and away rates and average goals per edition (DuckDB, over partidas).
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
)
SELECT tournament_id, match_season_year, count(*) AS played,
       count(*) FILTER (WHERE home_team_goals > away_team_goals) / count(*) AS home_win_rate,
       count(*) FILTER (WHERE home_team_goals = away_team_goals) / count(*) AS draw_rate,
       count(*) FILTER (WHERE home_team_goals < away_team_goals) / count(*) AS away_win_rate,
       avg(home_team_goals) AS avg_home_goals, avg(away_team_goals) AS avg_away_goals
FROM m WHERE home_team_goals IS NOT NULL AND away_team_goals IS NOT NULL
GROUP BY 1, 2
