WITH lists AS (SELECT match_id, doc->'$.content.h2h.matches[*]' AS listed FROM matches),
elements AS (SELECT *, unnest(listed) AS entry, generate_subscripts(listed, 1)::INTEGER AS entry_no FROM lists),
scored AS (
    SELECT *, regexp_extract(entry->>'$.status.scoreStr', '^([0-9]{1,9}) *- *([0-9]{1,9})$', ['home', 'away']) AS score
    FROM elements WHERE json_type(entry) = 'OBJECT'
)
SELECT match_id, entry_no, TRY_CAST(entry->>'$.time.utcTime' AS TIMESTAMPTZ) AS played_at,
    TRY_CAST(entry->>'$.league.id' AS BIGINT) AS meeting_league_id,
    TRY_CAST(entry->>'$.home.id' AS BIGINT) AS meeting_home_id,
    TRY_CAST(entry->>'$.away.id' AS BIGINT) AS meeting_away_id,
    coalesce((entry->>'$.status.finished') = 'true', false) AS finished,
    TRY_CAST(score.home AS INTEGER) AS meeting_home_score, TRY_CAST(score.away AS INTEGER) AS meeting_away_score,
    CASE WHEN finished AND meeting_home_score > meeting_away_score THEN meeting_home_id
        WHEN finished AND meeting_home_score < meeting_away_score THEN meeting_away_id END AS winner_id
FROM scored
