WITH sightings AS (
    SELECT match_id, fetched_at, status,
        (status.utc_time, status.started, status.finished, status.cancelled, status.score_str) AS tracked
    FROM entries QUALIFY entry_id = max(entry_id) OVER (PARTITION BY match_id, fetched_at)
),
openings AS (
    SELECT * FROM sightings
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY match_id ORDER BY fetched_at)
)
SELECT match_id, (row_number() OVER fixture)::INTEGER AS version_no, status.utc_time, status.started, status.finished,
    status.cancelled, status.score_str, fetched_at AS valid_from, lead(fetched_at) OVER fixture AS valid_to,
    valid_to IS NULL AS is_current
FROM openings WINDOW fixture AS (PARTITION BY match_id ORDER BY fetched_at)
