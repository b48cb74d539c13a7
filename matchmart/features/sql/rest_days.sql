WITH rested AS (
    SELECT match_id, team_id, opponent_id, kickoff, kickoff_date, lag(match_id) OVER career AS previous_match_id,
        (kickoff_date - lag(kickoff_date) OVER career)::INTEGER AS rest_days
    FROM games WINDOW career AS (PARTITION BY team_id ORDER BY kickoff, match_id)
)
SELECT g.match_id, g.team_id, g.opponent_id, g.kickoff, g.previous_match_id, g.rest_days,
    o.rest_days AS opponent_rest_days,
    (SELECT count(*)::INTEGER FROM rested e WHERE e.team_id = g.team_id AND g.kickoff_date - e.kickoff_date <= 14
        AND (e.kickoff, e.match_id) < (g.kickoff, g.match_id)) AS games_last_14_days
FROM rested g JOIN rested o ON o.match_id = g.match_id AND o.team_id = g.opponent_id
