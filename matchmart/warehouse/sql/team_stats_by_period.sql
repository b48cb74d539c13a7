WITH per_side AS (
    SELECT *, if(side = 'home', home_number, away_number) AS plain_number,
        regexp_extract(if(side = 'home', home_value, away_value), '^([-+.0-9]+) \(([-+.0-9]+)%\)$', ['n', 'pct'])
            AS parts
    FROM first_items JOIN sides USING (match_id)
)
SELECT match_id, period, stat_key, side, team_id, stat_name,
    coalesce(plain_number, TRY_CAST(parts.n AS DOUBLE)) AS stat_value, TRY_CAST(parts.pct AS DOUBLE) AS stat_percent
FROM per_side
