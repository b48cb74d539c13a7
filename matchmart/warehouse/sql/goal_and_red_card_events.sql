WITH maps AS (
    SELECT match_id, side, 'goal' AS kind, doc->('$.header.events.' || side || 'TeamGoals') AS by_name FROM sides
    UNION ALL SELECT match_id, side, 'red_card', doc->('$.header.events.' || side || 'TeamRedCards') FROM sides
),
lists AS (SELECT *, unnest(json_keys(by_name)) AS player_label, unnest(by_name->'$.*') AS listed FROM maps),
elements AS (
    SELECT *, unnest(listed->'$[*]') AS event, generate_subscripts(json_extract(listed, '$[*]'), 1)::INTEGER AS event_no
    FROM lists
)
SELECT match_id, side, kind, player_label, event_no, TRY_CAST(event->>'eventId' AS BIGINT) AS event_id,
    TRY_CAST(event->>'$.player.id' AS BIGINT) AS player_id, TRY_CAST(event->>'time' AS INTEGER) AS minute,
    TRY_CAST(event->>'overloadTime' AS INTEGER) AS minute_added,
    TRY_CAST(event->>'assistPlayerId' AS BIGINT) AS assist_player_id,
    coalesce((event->>'ownGoal') = 'true', false) AS own_goal
FROM elements WHERE json_type(event) = 'OBJECT'
