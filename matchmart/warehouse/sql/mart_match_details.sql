SELECT match_id, match_name, match_round, kickoff AS match_datetime, league_id, league_name, parent_league_name,
    home_team_id, home_team_name, away_team_id, away_team_name, home_score, away_score, result,
    home_formation, away_formation, stadium_name, stadium_city, match_status
FROM versioned_matches
