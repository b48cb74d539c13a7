WITH fact_keys AS (SELECT match_id FROM matches),
mart_keys AS (SELECT match_id FROM versioned_matches),
tests(model, test_name, rows_checked, failures) AS (
    SELECT 'fact_matches', 'not_null', count(*), count(*) - count(match_id) FROM fact_keys
    UNION ALL SELECT 'mart_match_details', 'not_null', count(*), count(*) - count(match_id) FROM mart_keys
    UNION ALL SELECT 'fact_matches', 'unique', count(*), count(DISTINCT match_id) FILTER (copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY match_id) AS copies FROM fact_keys)
    UNION ALL SELECT 'mart_match_details', 'unique', count(*), count(DISTINCT match_id) FILTER (copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY match_id) AS copies FROM mart_keys)
)
SELECT model, test_name, 'match_id' AS column_name, rows_checked, failures, failures = 0 AS passed FROM tests
