WITH first_table AS (
    SELECT * FROM usable WHERE loaded_at < '2024-06-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC, landing_id DESC) = 1
),
in_window AS (
    SELECT match_id FROM first_table WHERE kickoff >= '2024-05-01 00:00:00+00'
    UNION SELECT match_id FROM matches WHERE kickoff >= '2024-05-01 00:00:00+00'
)
SELECT match_id, landing_id, kickoff, home_score, away_score, match_status, true AS reprocessed
FROM matches SEMI JOIN in_window USING (match_id)
UNION ALL
SELECT match_id, landing_id, kickoff, home_score, away_score, match_status, false
FROM first_table ANTI JOIN in_window USING (match_id)
