SELECT field_name, field_value, count(*) AS occurrences, count(DISTINCT match_id) AS matches,
    list_contains(allowed, field_value) AS accepted
FROM (
    SELECT 'match_status', match_status, match_id, ['finished', 'started', 'cancelled', 'scheduled'] FROM matches
    UNION ALL SELECT 'role', role, match_id, ['starter', 'sub', 'unavailable'] FROM lineup_entries
    UNION ALL SELECT 'unavailability_type', unavailability_type, match_id, ['injury', 'suspension', 'international']
        FROM lineup_entries
    UNION ALL SELECT 'event_type', event_type, match_id, ['Goal', 'Card', 'Substitution', 'Half', 'AddedTime']
        FROM match_events
    UNION ALL SELECT 'card', card, match_id, ['Yellow', 'Red', 'YellowRed'] FROM match_events
    UNION ALL SELECT 'shot_event_type', event_type, match_id, ['Goal', 'AttemptSaved', 'Miss', 'Post'] FROM shots
) AS coded(field_name, field_value, match_id, allowed)
WHERE field_value IS NOT NULL
GROUP BY ALL
