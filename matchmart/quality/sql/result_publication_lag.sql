WITH listed AS (
    SELECT match_id, last(league_id ORDER BY fetched_at, entry_id) AS league_id,
        last(kickoff ORDER BY fetched_at, entry_id) FILTER (kickoff IS NOT NULL) AS kickoff,
        min(fetched_at) FILTER (finished) AS listed_at
    FROM entries GROUP BY match_id HAVING bool_or(finished)
),
landed AS (SELECT match_id, min(loaded_at) AS landed_at FROM usable WHERE match_status = 'finished' GROUP BY ALL)
SELECT *, floor((epoch_us(listed_at) - epoch_us(kickoff)) / 1e6)::BIGINT AS listed_lag_seconds,
    floor((epoch_us(landed_at) - epoch_us(kickoff)) / 1e6)::BIGINT AS landed_lag_seconds
FROM listed LEFT JOIN landed USING (match_id)
