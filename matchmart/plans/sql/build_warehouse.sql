SELECT 'raw_matches' AS model, 'staging' AS layer, count(*) AS row_count, count(DISTINCT match_id) AS match_count
FROM landings WHERE json_type(general) = 'OBJECT'
UNION ALL SELECT 'dim_teams', 'staging', count(*), count(DISTINCT match_id) FROM sides
UNION ALL SELECT 'dim_leagues', 'staging', count(*), NULL FROM league_versions
UNION ALL SELECT 'dim_players', 'staging', count(*), count(DISTINCT match_id) FROM lineup_entries
UNION ALL SELECT 'fact_matches', 'staging', count(*), count(DISTINCT match_id) FROM matches
UNION ALL SELECT 'fact_stats', 'staging', count(*), count(DISTINCT match_id) FROM stat_items
UNION ALL SELECT 'mart_match_details', 'marts', count(*), count(DISTINCT match_id) FROM versioned_matches
UNION ALL SELECT 'mart_player_performance', 'marts', count(*), count(DISTINCT match_id) FROM player_mart
UNION ALL SELECT 'mart_team_statistics', 'marts', count(*), count(DISTINCT match_id) FROM statistics_mart
