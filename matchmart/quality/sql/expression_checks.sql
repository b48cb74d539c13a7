SELECT check_name, match_id, count(*) AS failing_rows
FROM (
    SELECT 'score_not_negative' AS check_name, match_id FROM matches WHERE home_score < 0 OR away_score < 0
    UNION ALL SELECT 'teams_differ', match_id FROM matches WHERE home_team_id = away_team_id
    UNION ALL SELECT 'attendance_not_negative', match_id FROM matches WHERE attendance < 0
    UNION ALL SELECT 'eleven_starters', match_id FROM lineup_entries WHERE role = 'starter'
        GROUP BY match_id, side HAVING count(*) != 11
    UNION ALL SELECT 'rating_in_range', match_id FROM lineup_entries WHERE rating NOT BETWEEN 0 AND 10
    UNION ALL SELECT 'xg_in_range', match_id FROM shots WHERE expected_goals NOT BETWEEN 0 AND 1
    UNION ALL SELECT 'possession_sums_to_100', match_id FROM stat_items
        WHERE stat_key = 'possession' AND home_number + away_number NOT BETWEEN 99 AND 101
)
GROUP BY ALL
