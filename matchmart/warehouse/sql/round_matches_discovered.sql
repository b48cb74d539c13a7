WITH lists AS (
    SELECT match_id AS document_id, loaded_at, landing_id, doc->'$.content.matchFacts.matchesInRound[*]' AS listed
    FROM matches
),
elements AS (SELECT *, unnest(listed) AS entry, generate_subscripts(listed, 1) AS entry_no FROM lists),
mentions AS (
    SELECT *, TRY_CAST(entry->>'id' AS BIGINT) AS match_id,
        coalesce((entry->>'$.status.finished') = 'true', false) AS finished
    FROM elements WHERE match_id IS NOT NULL
)
SELECT match_id, TRY_CAST(entry->>'utcTime' AS TIMESTAMPTZ) AS kickoff,
    json_value(entry, '$.roundName')->>'$' AS round_name, TRY_CAST(entry->>'$.home.id' AS BIGINT) AS home_team_id,
    TRY_CAST(entry->>'$.away.id' AS BIGINT) AS away_team_id, TRY_CAST(entry->>'homeScore' AS INTEGER) AS home_score,
    TRY_CAST(entry->>'awayScore' AS INTEGER) AS away_score, finished,
    count(DISTINCT document_id) OVER (PARTITION BY match_id) AS mentioned_by,
    match_id IN (SELECT match_id FROM usable) AS has_document
FROM mentions
QUALIFY row_number() OVER (
    PARTITION BY match_id ORDER BY finished DESC, loaded_at DESC, landing_id DESC, entry_no DESC
) = 1
