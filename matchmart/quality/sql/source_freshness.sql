SELECT source_name, league_id, max(seen_at) AS last_seen_at,
    (epoch_us(TIMESTAMPTZ '2025-05-01 18:15:00+00') - epoch_us(last_seen_at)) // 1000000 AS age_seconds,
    CASE WHEN age_seconds > 24 * 3600 THEN 'error' WHEN age_seconds > 12 * 3600 THEN 'warn' ELSE 'pass' END AS freshness
FROM (
    SELECT 'match_documents' AS source_name, source_league_id AS league_id, loaded_at AS seen_at FROM match_documents
    UNION ALL SELECT 'fixture_entries', league_id, fetched_at FROM fixture_entries
)
WHERE seen_at <= '2025-05-01 18:15:00+00'
GROUP BY source_name, league_id
