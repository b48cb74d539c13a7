WITH upcoming AS (
    SELECT match_id, kickoff, TRY_CAST(home.id AS BIGINT) AS home_id, TRY_CAST(away.id AS BIGINT) AS away_id
    FROM fixtures
    WHERE NOT finished AND status.cancelled IS NOT TRUE AND kickoff >= '2025-05-01 00:00:00+00' AND home_id != away_id
),
teams AS (
    SELECT match_id, 'home' AS side, home_id AS team_id, away_id AS opponent_id, kickoff FROM upcoming
    UNION ALL SELECT match_id, 'away', away_id, home_id, kickoff FROM upcoming
),
frames AS (
    SELECT t.*, points, goals_for, goals_against, xg_for, xg_against, kickoff_date
    FROM teams t LEFT JOIN games_with_xg e
        ON e.team_id = t.team_id AND e.kickoff < t.kickoff AND e.match_id != t.match_id
    QUALIFY row_number() OVER (PARTITION BY t.match_id, t.side ORDER BY e.kickoff DESC, e.match_id DESC) <= 5
)
SELECT match_id, side, team_id, opponent_id, kickoff, count(points)::INTEGER AS prior_games, avg(points) AS avg_points,
    avg(goals_for) AS avg_goals_for, avg(goals_against) AS avg_goals_against, avg(xg_for) AS avg_xg_for,
    avg(xg_against) AS avg_xg_against, min(timezone('UTC', kickoff)::DATE - kickoff_date)::INTEGER AS rest_days
FROM frames
GROUP BY ALL
