-- Team dimension (DuckDB, over times), stamped with the default run time.
SELECT md5(CAST(team_id AS VARCHAR)) AS team_sk, team_id, team_name, team_code, country_name, founded_year,
       is_national, source_file, ingestion_date, TIMESTAMPTZ '2024-02-01 00:00:00+00' AS gold_ingestion_date
FROM times
