SELECT zone, nullif(season, '') AS season, count(*) AS row_count, count(DISTINCT match_id) AS match_count
FROM (
    SELECT 'matches' AS zone, match_id FROM matches
    UNION ALL SELECT 'players', match_id FROM lineup_entries
    UNION ALL SELECT 'shots', match_id FROM shots
    UNION ALL SELECT 'stats', match_id FROM stat_items
) JOIN matches USING (match_id)
GROUP BY ALL
