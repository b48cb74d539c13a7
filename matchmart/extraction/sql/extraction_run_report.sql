SELECT config_file, season, t.team_name, count(match_id) AS fixtures, count(*) FILTER (finished) AS completed,
    count(*) FILTER (finished AND match_id IN (SELECT match_id FROM usable)) AS available,
    count(*) FILTER (finished AND match_id NOT IN (SELECT match_id FROM usable)) AS missing
FROM tasks t LEFT JOIN task_fixtures USING (config_file, season)
GROUP BY config_file, season, t.team_name
