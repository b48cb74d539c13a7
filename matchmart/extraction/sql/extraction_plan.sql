SELECT config_file, season, replace(season, '/', '_') AS season_token,
    'extract_' || replace(string_split(config_file, '/')[-1], '.json', '') || '_' || season_token AS task_id,
    team_id, team_name, league_id, 'raw/json/' || team_name || '/' || season_token AS target_folder
FROM tasks
