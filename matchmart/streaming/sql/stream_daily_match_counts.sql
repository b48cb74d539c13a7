WITH finished AS (
    SELECT source_league_id, match_id, loaded_at,
        timezone('UTC', date_trunc('day', timezone('UTC', kickoff))::TIMESTAMP) AS window_start
    FROM usable WHERE match_status = 'finished' AND kickoff IS NOT NULL
)
SELECT source_league_id, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS landings,
    count(*) FILTER (loaded_at >= window_start + INTERVAL 96 HOUR) AS late_landings,
    count(DISTINCT match_id) AS matches,
    count(DISTINCT match_id) FILTER (loaded_at < window_start + INTERVAL 96 HOUR) AS on_time_matches
FROM finished
GROUP BY source_league_id, window_start
