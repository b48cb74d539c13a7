SELECT landing_id, TRY_CAST(regexp_extract(source_file, '([0-9]+)\.json$', 1) AS BIGINT) AS file_match_id,
    nullif(regexp_extract(source_file, '^raw/json/([^/]+)/[^/]+/[^/]+$', 1), '') AS team_folder,
    nullif(replace(regexp_extract(source_file, '^raw/json/[^/]+/([^/]+)/[^/]+$', 1), '_', '/'), '') AS folder_season,
    match_id,
    CASE WHEN match_id IS NULL THEN 'unusable' WHEN file_match_id IS NULL THEN 'no_file_id'
        WHEN file_match_id != match_id THEN 'id_mismatch' WHEN team_folder IS NULL THEN 'bad_layout'
        WHEN season != folder_season THEN 'season_mismatch' ELSE 'ok' END AS verdict
FROM landings
