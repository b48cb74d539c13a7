SELECT check_name, match_id, missing_id, count(*) AS failing_rows
FROM (
    SELECT 'lineup_team', match_id, team_id FROM lineup_entries ANTI JOIN sides USING (match_id, team_id)
    UNION ALL SELECT 'shot_team', match_id, team_id FROM shots ANTI JOIN sides USING (match_id, team_id)
    UNION ALL SELECT 'shot_player', match_id, player_id FROM shots ANTI JOIN lineup_entries USING (match_id, player_id)
    UNION ALL SELECT 'match_fixture', match_id, match_id FROM matches ANTI JOIN fixtures USING (match_id)
    UNION ALL SELECT 'forecast_fixture', match_id, match_id
        FROM (SELECT DISTINCT forecast_id, match_id FROM forecast_log) ANTI JOIN fixtures USING (match_id)
) AS dangling(check_name, match_id, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
