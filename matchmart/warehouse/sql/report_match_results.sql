SELECT match_id, kickoff AS match_datetime, league_name, home_team_name || ' vs ' || away_team_name AS matchup,
    home_score || '-' || away_score AS score, result
FROM versioned_matches
ORDER BY match_datetime DESC NULLS LAST
