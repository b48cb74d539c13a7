SELECT table_name, league_id, count(*) AS row_count, count(DISTINCT match_id) AS match_count,
    min(kickoff) AS first_kickoff, max(kickoff) AS last_kickoff
FROM (
    SELECT 'marts.mart_match_details' AS table_name, league_id, match_id, kickoff FROM versioned_matches
    UNION ALL SELECT 'marts.mart_player_performance', league_id, match_id, match_date FROM player_mart
    UNION ALL SELECT 'marts.mart_team_statistics', league_id, match_id, match_date FROM statistics_mart
)
GROUP BY table_name, league_id
