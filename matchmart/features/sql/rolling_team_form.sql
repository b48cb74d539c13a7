SELECT match_id, team_id, side, kickoff, (count(*) OVER five)::INTEGER AS prior_games,
    avg(goals_for) OVER five AS avg_goals_for, avg(goals_against) OVER five AS avg_goals_against,
    avg(points) OVER five AS avg_points
FROM games WINDOW five AS (PARTITION BY team_id ORDER BY kickoff, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
