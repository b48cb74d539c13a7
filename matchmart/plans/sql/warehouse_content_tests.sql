SELECT model, test_name, column_name, rows_checked, failures, failures = 0 AS passed
FROM (
    SELECT 'dim_teams', 'accepted_values', 'team_side', count(*),
        count(DISTINCT side) FILTER (side NOT IN ('home', 'away')) FROM sides
    UNION ALL SELECT 'dim_players', 'accepted_values', 'role', count(*),
        count(DISTINCT role) FILTER (role NOT IN ('starter', 'sub', 'unavailable')) FROM lineup_entries
    UNION ALL SELECT 'fact_matches', 'accepted_values', 'match_status', count(*),
        count(DISTINCT match_status) FILTER (match_status NOT IN ('finished', 'started', 'cancelled', 'scheduled'))
        FROM matches
    UNION ALL SELECT 'fact_stats', 'accepted_values', 'is_highlighted', count(*),
        count(DISTINCT is_highlighted) FILTER (is_highlighted NOT IN ('home', 'away', 'equal')) FROM stat_items
    UNION ALL SELECT 'mart_match_details', 'accepted_values', 'result', count(*),
        count(DISTINCT result) FILTER (result NOT IN ('home_win', 'draw', 'away_win')) FROM versioned_matches
    UNION ALL SELECT 'mart_player_performance', 'accepted_values', 'performance_category', count(*),
        count(DISTINCT performance_category)
            FILTER (performance_category NOT IN ('excellent', 'good', 'average', 'poor')) FROM player_mart
    UNION ALL SELECT 'mart_player_performance', 'accepted_values', 'match_result', count(*),
        count(DISTINCT match_result) FILTER (match_result NOT IN ('win', 'draw', 'loss')) FROM player_mart
    UNION ALL SELECT 'mart_team_statistics', 'accepted_values', 'stat_advantage', count(*),
        count(DISTINCT stat_advantage) FILTER (stat_advantage NOT IN ('home_advantage', 'away_advantage', 'tied'))
        FROM statistics_mart
    UNION ALL SELECT 'fact_matches', 'relationships', 'league_id', count(*),
        count(DISTINCT league_id) FILTER (league_id NOT IN (SELECT league_id FROM league_versions)) FROM matches
    UNION ALL SELECT 'fact_stats', 'relationships', 'match_id', count(*),
        count(DISTINCT match_id) FILTER (match_id NOT IN (SELECT match_id FROM matches)) FROM stat_items
    UNION ALL SELECT 'dim_players', 'relationships', 'team_id', count(*),
        count(DISTINCT team_id) FILTER (team_id NOT IN (SELECT team_id FROM sides WHERE team_id IS NOT NULL))
        FROM lineup_entries
    UNION ALL SELECT 'fact_matches', 'expression_is_true', 'home_score', count(*), count(*) FILTER (home_score < 0)
        FROM matches
    UNION ALL SELECT 'fact_matches', 'expression_is_true', 'away_score', count(*), count(*) FILTER (away_score < 0)
        FROM matches
    UNION ALL SELECT 'dim_players', 'expression_is_true', 'rating', count(*),
        count(*) FILTER (rating NOT BETWEEN 0 AND 10) FROM lineup_entries
) AS tests(model, test_name, column_name, rows_checked, failures)
