WITH runs AS (
    SELECT match_id, CASE WHEN loaded_at < '2024-01-01 00:00:00+00' THEN 1
        WHEN loaded_at < '2025-01-01 00:00:00+00' THEN 2 ELSE 3 END AS run
    FROM usable
)
SELECT match_id, landing_id, kickoff, home_team_id, away_team_id, home_score, away_score, match_status,
    min(run) AS inserted_run, max(run) AS updated_run
FROM matches JOIN runs USING (match_id)
GROUP BY ALL
