SELECT m.match_id, m.home_team_id, m.away_team_id, count(e.match_id) AS meetings,
    count(*) FILTER (points = 3) AS home_team_wins, count(*) FILTER (points = 1) AS draws,
    count(*) FILTER (points = 0) AS away_team_wins, coalesce(sum(goals_for), 0)::BIGINT AS home_team_goals,
    coalesce(sum(goals_against), 0)::BIGINT AS away_team_goals,
    last(e.match_id ORDER BY e.kickoff, e.match_id) AS last_meeting_id
FROM played m LEFT JOIN games e ON e.team_id = m.home_team_id AND e.opponent_id = m.away_team_id
    AND (e.kickoff, e.match_id) < (m.kickoff, m.match_id)
GROUP BY ALL
