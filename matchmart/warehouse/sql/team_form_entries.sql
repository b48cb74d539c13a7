WITH lists AS (
    SELECT match_id, side, team_id, doc->'$.content.matchFacts.teamForm'->if(side = 'home', 0, 1)->'$[*]' AS listed
    FROM sides
),
elements AS (SELECT *, unnest(listed) AS entry, generate_subscripts(listed, 1)::INTEGER AS entry_no FROM lists)
SELECT match_id, side, entry_no, team_id, TRY_CAST(entry->>'$.date.utcTime' AS TIMESTAMPTZ) AS played_at,
    TRY_CAST(entry->>'result' AS INTEGER) AS result, json_value(entry, '$.resultString')->>'$' AS result_string,
    json_value(entry, '$.score')->>'$' AS score,
    CASE 'true' WHEN (entry->>'$.home.isOurTeam') THEN 'home'
        WHEN (entry->>'$.away.isOurTeam') THEN 'away' END AS venue,
    TRY_CAST(CASE venue WHEN 'home' THEN entry->>'$.away.id' WHEN 'away' THEN entry->>'$.home.id' END AS BIGINT)
        AS opponent_id
FROM elements WHERE json_type(entry) = 'OBJECT'
