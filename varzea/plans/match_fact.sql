-- Match fact after a run on an empty target (DuckDB, over partidas).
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
SELECT md5(CAST(match_id AS VARCHAR)) AS match_sk, match_id AS match_src_id,
       md5(CAST(home_team_id AS VARCHAR)) AS home_team_sk, md5(CAST(away_team_id AS VARCHAR)) AS away_team_sk,
       md5(CAST(venue_id AS VARCHAR)) AS venue_sk,
       md5(coalesce(CAST(tournament_id AS VARCHAR), '') || '||' || coalesce(CAST(match_season_year AS VARCHAR), '')) AS tournament_sk,
       match_date, match_season_year, match_round, match_status, match_referee, home_team_goals, away_team_goals,
       home_team_halftime_goals, away_team_halftime_goals, home_team_fulltime_goals, away_team_fulltime_goals,
       is_finished, ingestion_date AS silver_ingestion_date, TIMESTAMPTZ '2024-02-01 00:00:00+00' AS gold_ingestion_date
FROM m
