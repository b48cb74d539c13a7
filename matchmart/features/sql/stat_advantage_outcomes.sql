WITH compared AS (
    SELECT stat_key, result,
        CASE WHEN home_number > away_number THEN 'home_win' WHEN home_number < away_number THEN 'away_win' END AS leader
    FROM first_items JOIN played USING (match_id)
    WHERE period = 'All' AND home_number IS NOT NULL AND away_number IS NOT NULL
)
SELECT stat_key, count(*) AS matches, count(*) - count(leader) AS level,
    count(*) FILTER (result = leader) AS leader_wins, count(leader) FILTER (result = 'draw') AS leader_draws,
    count(*) FILTER (result NOT IN (leader, 'draw')) AS leader_losses,
    leader_wins / nullif(count(leader), 0) AS leader_win_rate
FROM compared
GROUP BY stat_key
