WITH found AS (
    SELECT season, stat_key, stat_name, count(DISTINCT match_id) AS matches
    FROM stat_items JOIN matches USING (match_id) WHERE season IS NOT NULL AND stat_key IS NOT NULL GROUP BY ALL
),
steps AS (
    SELECT season, lag(season) OVER (ORDER BY season) AS previous_season FROM (SELECT DISTINCT season FROM found)
    QUALIFY previous_season IS NOT NULL
)
SELECT s.season, previous_season, stat_key, stat_name, if(min(f.season) = s.season, 'added', 'removed') AS change,
    min(matches) AS matches
FROM steps s JOIN found f ON f.season IN (s.season, previous_season)
GROUP BY s.season, previous_season, stat_key, stat_name
HAVING count(*) = 1
