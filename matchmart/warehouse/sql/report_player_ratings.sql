SELECT team_name, player_name, performance_category, count(*) AS matches_played, avg(rating) AS avg_rating
FROM player_mart
GROUP BY ALL
ORDER BY avg_rating DESC NULLS LAST
