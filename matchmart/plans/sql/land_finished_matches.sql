SELECT team_name, w.season, match_id,
    'raw/json/' || team_name || '/' || replace(w.season, '/', '_') || '/' || match_id || '.json' AS object_key,
    if(landing_id IS NULL, 'no_details', 'landed') AS outcome, landing_id, strlen(body) AS body_bytes
FROM (SELECT DISTINCT team_name, season, match_id FROM task_fixtures WHERE finished AND team_name IS NOT NULL) w
LEFT JOIN matches USING (match_id)
