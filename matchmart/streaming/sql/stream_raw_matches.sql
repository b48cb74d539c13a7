SELECT landing_id, if(match_id IS NULL, 'quarantine', 'raw') AS destination, source_file,
    timezone('UTC', loaded_at)::DATE AS load_date, match_id, if(match_id IS NULL, NULL, kickoff) AS kickoff,
    if(match_id IS NULL, NULL, match_status) AS match_status, strlen(body) AS body_bytes
FROM landings
