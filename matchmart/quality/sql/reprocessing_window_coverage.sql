WITH landed AS (
    SELECT match_id, p.parent_league_id, p.kickoff, u.loaded_at,
        bool_and((u.match_status, u.home_score, u.away_score)
            IS NOT DISTINCT FROM (p.match_status, p.home_score, p.away_score))
            OVER (PARTITION BY match_id ORDER BY u.loaded_at DESC, u.landing_id DESC) AS final_from_here
    FROM played p JOIN usable u USING (match_id)
),
waits AS (
    SELECT match_id, parent_league_id, min(epoch_us(loaded_at) - epoch_us(kickoff)) AS waited
    FROM landed WHERE final_from_here GROUP BY ALL
)
SELECT parent_league_id, window_days, count(*) AS matches,
    count(*) FILTER (waited <= window_days * 86400000000) AS settled, settled / count(*) AS settled_share
FROM (SELECT *, unnest([1, 2, 3, 7, 14, 30]) AS window_days FROM waits)
GROUP BY parent_league_id, window_days
