WITH per_match AS (
    SELECT parent_league_id, season, player_id, match_id, max(rating) AS rating, max(player_name) AS player_name
    FROM lineup_entries JOIN played USING (match_id)
    WHERE player_id IS NOT NULL AND rating IS NOT NULL AND parent_league_id IS NOT NULL AND season IS NOT NULL
    GROUP BY ALL
),
regulars AS (
    SELECT parent_league_id, season, player_id, max(player_name) AS player_name, count(*) AS rated_matches,
        sum(round(rating * 1e6)) / count(*) / 1e6 AS avg_rating
    FROM per_match GROUP BY ALL HAVING count(*) >= 5
)
SELECT parent_league_id, season,
    row_number() OVER (
        PARTITION BY parent_league_id, season ORDER BY avg_rating DESC, rated_matches DESC, player_id
    )::INTEGER AS place,
    player_id, player_name, rated_matches, avg_rating
FROM regulars QUALIFY place <= 10
