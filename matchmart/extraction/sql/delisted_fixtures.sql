WITH listings AS (SELECT *, TRY_CAST(fixture_id AS BIGINT) AS match_id FROM page_entries WHERE match_id IS NOT NULL),
fetches AS (
    SELECT fetch_id, lead(fetched_at) OVER (PARTITION BY league_id, season ORDER BY fetched_at, fetch_id) AS delisted_at
    FROM league_pages WHERE fetch_id IN (SELECT fetch_id FROM listings)
)
SELECT league_id, season, match_id, min(fetched_at) OVER fixture AS first_listed_at, fetched_at AS last_listed_at,
    delisted_at, TRY_CAST(utc_time AS TIMESTAMPTZ) AS kickoff, coalesce(finished, false) AS finished
FROM listings JOIN fetches USING (fetch_id)
WINDOW fixture AS (PARTITION BY league_id, season, match_id)
QUALIFY row_number() OVER (fixture ORDER BY fetched_at DESC, fetch_id DESC, entry_no DESC) = 1
    AND delisted_at IS NOT NULL
