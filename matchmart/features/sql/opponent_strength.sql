WITH form AS (
    SELECT match_id, team_id AS opponent_id, (count(*) OVER five)::INTEGER AS opponent_games,
        avg(points) OVER five AS opponent_avg_points, avg(goals_for - goals_against) OVER five AS opponent_avg_goal_diff
    FROM games
    WINDOW five AS (PARTITION BY team_id ORDER BY kickoff, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT match_id, team_id, opponent_id, opponent_games, opponent_avg_points, opponent_avg_goal_diff,
    avg(opponent_avg_points) OVER own_five AS schedule_strength
FROM games JOIN form USING (match_id, opponent_id)
WINDOW own_five AS (PARTITION BY team_id ORDER BY kickoff, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
