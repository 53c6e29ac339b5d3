-- Top 10 goal scorers per tournament edition, ties kept (DuckDB, over eventos and partidas).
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
e AS (
    SELECT * FROM eventos
    QUALIFY row_number() OVER (
        PARTITION BY event_sk
        ORDER BY ingestion_date DESC NULLS LAST, match_src_id DESC NULLS LAST, team_id DESC NULLS LAST,
                 team_name DESC NULLS LAST, player_id DESC NULLS LAST, player_name DESC NULLS LAST,
                 assist_player_id DESC NULLS LAST, assist_player_name DESC NULLS LAST, minute DESC NULLS LAST,
                 extra_time DESC NULLS LAST, match_minute_abs DESC NULLS LAST, event_type DESC NULLS LAST,
                 event_detail DESC NULLS LAST, comments DESC NULLS LAST, source_file DESC NULLS LAST) = 1
),
g AS (
    SELECT m.tournament_id, m.match_season_year, e.player_id, count(*) AS goals, max(e.player_name) AS player_name
    FROM e JOIN m ON e.match_src_id = m.match_id
    WHERE lower(trim(e.event_type)) = 'goal' AND e.event_detail IN ('Normal Goal', 'Penalty') AND e.player_id IS NOT NULL
    GROUP BY ALL
),
r AS (
    SELECT *, CAST(rank() OVER (PARTITION BY tournament_id, match_season_year ORDER BY goals DESC) AS INTEGER) AS rank FROM g
)
SELECT tournament_id, match_season_year, player_id, player_name, goals, rank FROM r WHERE rank <= 10
