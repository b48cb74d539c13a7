SELECT match_id, e.entry_id, e.league_id, e.season, min(e.fetched_at) OVER (PARTITION BY match_id) AS first_seen_at,
    e.fetched_at AS completed_at, e.status.score_str, NOT latest.finished AS withdrawn
FROM entries e JOIN fixtures latest USING (match_id)
QUALIFY e.finished AND row_number() OVER (PARTITION BY match_id, e.finished ORDER BY e.fetched_at, e.entry_id) = 1
