-- All-time record per team with its name (DuckDB, over partidas and times).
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
s AS (
    SELECT md5(CAST(home_team_id AS VARCHAR)) AS team_fk, home_team_goals AS gf, away_team_goals AS ga FROM m
    UNION ALL
    SELECT md5(CAST(away_team_id AS VARCHAR)), away_team_goals, home_team_goals FROM m
),
t AS (
    SELECT team_fk, count(*) AS matches_played,
           count(*) FILTER (WHERE gf > ga) AS wins, count(*) FILTER (WHERE gf = ga) AS draws,
           count(*) FILTER (WHERE NOT (gf > ga OR gf = ga) OR gf IS NULL OR ga IS NULL) AS losses,
           CAST(sum(gf) AS BIGINT) AS total_goals_scored, CAST(sum(ga) AS BIGINT) AS total_goals_conceded
    FROM s GROUP BY 1
)
SELECT t.team_fk, matches_played, wins, draws, losses, total_goals_scored, total_goals_conceded,
       total_goals_scored - total_goals_conceded AS goal_difference, 3 * wins + draws AS total_points, d.team_name
FROM t LEFT JOIN (SELECT md5(CAST(team_id AS VARCHAR)) AS team_sk, team_name FROM times) d ON t.team_fk = d.team_sk
