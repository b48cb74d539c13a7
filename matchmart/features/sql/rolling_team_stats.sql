WITH own_values AS (
    SELECT match_id, team_id, kickoff, stat_key, if(side = 'home', home_number, away_number) AS own_value
    FROM games LEFT JOIN (SELECT * FROM first_items WHERE period = 'All') USING (match_id)
),
spread AS (
    SELECT match_id, team_id, kickoff, max(own_value) FILTER (stat_key = 'possession') AS possession,
        max(own_value) FILTER (stat_key = 'total_shots') AS total_shots,
        max(own_value) FILTER (stat_key = 'shots_on_target') AS shots_on_target,
        max(own_value) FILTER (stat_key = 'passes') AS passes
    FROM own_values GROUP BY ALL
)
SELECT * EXCLUDE (kickoff), avg(possession) OVER five AS avg_possession, avg(total_shots) OVER five AS avg_total_shots,
    avg(shots_on_target) OVER five AS avg_shots_on_target, avg(passes) OVER five AS avg_passes
FROM spread WINDOW five AS (PARTITION BY team_id ORDER BY kickoff, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
