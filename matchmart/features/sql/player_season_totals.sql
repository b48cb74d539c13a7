WITH first_entries AS (
    SELECT player_id, team_id, season, role, rating, came_on, coalesce(went_off, 90) AS until,
        CASE role WHEN 'starter' THEN 0 WHEN 'sub' THEN came_on END AS since
    FROM lineup_entries JOIN played USING (match_id) WHERE player_id IS NOT NULL AND team_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, team_id, player_id ORDER BY role, side DESC, entry_no) = 1
)
SELECT player_id, team_id, season, count(*) FILTER (role = 'starter') AS starts,
    count(came_on) FILTER (role = 'sub') AS sub_appearances,
    count(*) FILTER (role = 'sub' AND came_on IS NULL) AS unused_sub,
    count(*) FILTER (role = 'unavailable') AS unavailable,
    coalesce(sum(greatest(least(until, 90) - greatest(since, 0), 0)) FILTER (since IS NOT NULL), 0)::BIGINT AS minutes,
    avg(rating) AS avg_rating
FROM first_entries
GROUP BY ALL
