SELECT match_id, match_date, home_team, away_team, stat_name, home_stat_value, away_stat_value, stat_advantage,
    match_result
FROM statistics_mart
WHERE stat_key IN ('Possession', 'Shots', 'Passes') OR stat_name IN ('Possession', 'Shots', 'Passes')
ORDER BY match_date DESC NULLS LAST
