WITH frames AS (
    SELECT g.match_id, g.team_id, e.xg_for, e.xg_against, e.goals_for, e.goals_against, e.kickoff
    FROM games g LEFT JOIN games_with_xg e ON e.team_id = g.team_id AND e.xg_for IS NOT NULL
        AND (e.kickoff, e.match_id) < (g.kickoff, g.match_id)
    QUALIFY row_number() OVER (PARTITION BY g.match_id, g.team_id ORDER BY e.kickoff DESC, e.match_id DESC) <= 5
)
SELECT match_id, team_id, count(xg_for)::INTEGER AS xg_games, avg(xg_for) AS avg_xg_for,
    avg(xg_against) AS avg_xg_against, avg(goals_for) AS avg_goals_for, avg(goals_against) AS avg_goals_against,
    max(kickoff) AS last_xg_kickoff
FROM frames
GROUP BY ALL
