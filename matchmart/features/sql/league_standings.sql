WITH totals AS (
    SELECT parent_league_id, season, team_id, max(team_name) AS team_name, count(*) AS played,
        count(*) FILTER (points = 3) AS wins, count(*) FILTER (points = 1) AS draws,
        count(*) FILTER (points = 0) AS losses, sum(goals_for)::BIGINT AS goals_for,
        sum(goals_against)::BIGINT AS goals_against, sum(goals_for - goals_against)::BIGINT AS goal_diff,
        sum(points)::BIGINT AS points
    FROM games WHERE parent_league_id IS NOT NULL AND season IS NOT NULL GROUP BY ALL
)
SELECT *, rank() OVER (
    PARTITION BY parent_league_id, season ORDER BY points DESC, goal_diff DESC, goals_for DESC
)::INTEGER AS table_rank
FROM totals
