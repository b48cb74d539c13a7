SELECT landing_id, source_file, loaded_at, match_id,
    CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc) != 'OBJECT' THEN 'not_object'
        WHEN json_type(general) IS DISTINCT FROM 'OBJECT' THEN 'no_general'
        WHEN match_id IS NULL THEN 'no_match_id'
        WHEN kickoff IS NULL THEN 'no_kickoff'
        WHEN home_team_id IS NULL OR away_team_id IS NULL OR home_team_id = away_team_id THEN 'bad_teams'
        WHEN match_status = 'finished' AND (result IS NULL OR home_score < 0 OR away_score < 0) THEN 'bad_score'
    END AS reason
FROM landings WHERE reason IS NOT NULL
