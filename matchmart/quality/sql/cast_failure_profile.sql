WITH slots(field_name, match_id, written) AS (
    SELECT 'score', match_id, doc->'$.header.teams[0].score' FROM matches
    UNION ALL SELECT 'score', match_id, doc->'$.header.teams[1].score' FROM matches
    UNION ALL SELECT 'match_round', match_id, general->'matchRound' FROM matches
    UNION ALL SELECT 'attendance', match_id,
        info->if(json_type(info, '$.Attendance') = 'OBJECT', '$.Attendance.number', '$.Attendance') FROM matches
    UNION ALL SELECT 'age', match_id, entry->'age' FROM lineup_entries
    UNION ALL SELECT 'rating', match_id, entry->'$.performance.rating' FROM lineup_entries WHERE role != 'unavailable'
    UNION ALL SELECT 'expected_goals', match_id, shot->'expectedGoals' FROM shots
    UNION ALL SELECT 'stat_value', match_id, item->'$.stats[0]' FROM stat_items
    UNION ALL SELECT 'stat_value', match_id, item->'$.stats[1]' FROM stat_items
),
classified AS (
    SELECT *, CASE WHEN (written->>'$') IS NULL THEN 'missing'
        WHEN json_type(written) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN isfinite(TRY_CAST(written->>'$' AS DOUBLE)) THEN 'text' ELSE 'unreadable' END AS class
    FROM slots
)
SELECT field_name, season, count(*) AS slots, count(*) FILTER (class = 'missing') AS missing,
    count(*) FILTER (class = 'number') AS as_number, count(*) FILTER (class = 'text') AS as_text,
    count(*) FILTER (class = 'unreadable') AS unreadable
FROM classified JOIN matches USING (match_id)
GROUP BY ALL
