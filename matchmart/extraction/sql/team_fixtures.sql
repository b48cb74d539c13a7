SELECT config_file, season, match_id, team_id, if(home.id = team_id::VARCHAR, 'home', 'away') AS side,
    TRY_CAST(if(side = 'home', away.id, home.id) AS BIGINT) AS opponent_id,
    if(side = 'home', away.name, home.name) AS opponent_name, kickoff, finished
FROM task_fixtures
