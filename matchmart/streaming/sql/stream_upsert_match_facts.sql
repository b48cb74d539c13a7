SELECT match_id, landing_id, loaded_at, kickoff, league_id, home_team_id, away_team_id, home_score, away_score,
    match_status, result
FROM matches
