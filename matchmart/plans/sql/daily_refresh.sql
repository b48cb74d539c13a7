SELECT match_id, folders, kickoff, match_status, home_score, away_score, result,
    (SELECT count(*) FROM lineup_entries e WHERE e.match_id = m.match_id) AS lineup_entries,
    (SELECT count(*) FROM stat_items i WHERE i.match_id = m.match_id) AS stat_items
FROM matches m
JOIN (SELECT match_id, count(DISTINCT team_name) AS folders FROM task_fixtures WHERE finished GROUP BY ALL)
    USING (match_id)
WHERE folders > 0
