WITH moves AS (
    SELECT *, lag(kickoff) OVER (PARTITION BY match_id ORDER BY fetched_at, entry_id) AS old_kickoff
    FROM entries WHERE kickoff IS NOT NULL QUALIFY kickoff != old_kickoff
)
SELECT match_id, row_number() OVER (PARTITION BY match_id ORDER BY fetched_at, entry_id)::INTEGER AS change_no,
    league_id, fetched_at AS noticed_at, old_kickoff, kickoff AS new_kickoff,
    floor((epoch_us(kickoff) - epoch_us(old_kickoff)) / 1e6)::BIGINT AS shift_seconds,
    floor((epoch_us(least(kickoff, old_kickoff)) - epoch_us(fetched_at)) / 1e6)::BIGINT AS notice_seconds
FROM moves
