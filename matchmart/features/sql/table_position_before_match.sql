WITH league_games AS (
    SELECT match_id, parent_league_id, season, kickoff_date, team_id, opponent_id, points, goals_for, goals_against
    FROM games WHERE parent_league_id IS NOT NULL AND season IS NOT NULL
),
totals AS (
    SELECT d.*, team_id, count(*) AS played, sum(points)::BIGINT AS points,
        sum(goals_for - goals_against)::BIGINT AS goal_diff, sum(goals_for) AS scored
    FROM (SELECT DISTINCT parent_league_id, season, kickoff_date FROM league_games) d
    JOIN league_games e USING (parent_league_id, season)
    WHERE e.kickoff_date < d.kickoff_date GROUP BY ALL
),
morning_tables AS (
    SELECT *, rank() OVER (
        PARTITION BY parent_league_id, season, kickoff_date ORDER BY points DESC, goal_diff DESC, scored DESC
    )::INTEGER AS place
    FROM totals
)
SELECT match_id, g.team_id, coalesce(max(t.played) FILTER (t.team_id = g.team_id), 0) AS played,
    coalesce(max(t.points) FILTER (t.team_id = g.team_id), 0) AS points,
    coalesce(max(t.goal_diff) FILTER (t.team_id = g.team_id), 0) AS goal_diff,
    max(place) FILTER (t.team_id = g.team_id) AS table_rank,
    max(place) FILTER (t.team_id = g.opponent_id) AS opponent_rank, count(t.team_id)::INTEGER AS teams_in_table
FROM league_games g LEFT JOIN morning_tables t USING (parent_league_id, season, kickoff_date)
GROUP BY match_id, g.team_id
