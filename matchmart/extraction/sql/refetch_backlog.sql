WITH wanted AS (
    SELECT DISTINCT match_id, league_id, season, status.score_str AS listed_score,
        regexp_extract(listed_score, '^([0-9]{1,9}) *- *([0-9]{1,9})$', ['home', 'away']) AS listed
    FROM task_fixtures WHERE finished
)
SELECT match_id, w.league_id, w.season,
    CASE WHEN landing_id IS NULL THEN 'no_document'
        WHEN match_status != 'finished' THEN 'not_finished'
        WHEN home_score IS NULL OR away_score IS NULL THEN 'no_score'
        WHEN TRY_CAST(listed.home AS INTEGER) != home_score OR TRY_CAST(listed.away AS INTEGER) != away_score
            THEN 'score_differs' END AS reason,
    listed_score, loaded_at AS document_loaded_at
FROM wanted w LEFT JOIN matches USING (match_id)
WHERE reason IS NOT NULL
