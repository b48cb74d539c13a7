SELECT landing_id, match_id, lag(landing_id) OVER landed AS previous_landing_id, loaded_at,
    lag(match_status) OVER landed AS old_status, match_status AS new_status,
    lag(home_score) OVER landed AS old_home_score, home_score AS new_home_score,
    lag(away_score) OVER landed AS old_away_score, away_score AS new_away_score,
    lag(kickoff) OVER landed AS old_kickoff, kickoff AS new_kickoff
FROM usable WINDOW landed AS (PARTITION BY match_id ORDER BY loaded_at, landing_id)
QUALIFY previous_landing_id IS NOT NULL AND (old_status, old_home_score, old_away_score, old_kickoff)
    IS DISTINCT FROM (match_status, home_score, away_score, kickoff)
