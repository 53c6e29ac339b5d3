-- Tournament-edition dimension (DuckDB, over torneios), stamped with the default run time.
SELECT md5(coalesce(CAST(tournament_id AS VARCHAR), '') || '||' || coalesce(CAST(season_year AS VARCHAR), '')) AS tournament_sk,
       tournament_id AS tournament_scr_id, tournament_name, country_name, season_year, season_start, season_end,
       is_current_season, source_file, TIMESTAMPTZ '2024-02-01 00:00:00+00' AS gold_ingestion_date
FROM torneios
