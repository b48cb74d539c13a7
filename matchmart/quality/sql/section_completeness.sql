WITH starters AS (
    SELECT match_id, count(DISTINCT side) AS lineups, count(rating) AS ratings
    FROM lineup_entries WHERE role = 'starter' GROUP BY ALL
)
SELECT parent_league_id, season, count(*) AS matches,
    count(*) FILTER (match_id IN (SELECT match_id FROM played)) AS played,
    count(*) FILTER (home_team_id IS NOT NULL AND away_team_id IS NOT NULL) AS with_teams,
    count(*) FILTER (lineups = 2) AS with_both_lineups, count(*) FILTER (lineups = 1) AS with_one_lineup,
    count(*) FILTER (ratings > 0) AS with_ratings,
    count(*) FILTER (match_id IN (SELECT match_id FROM stat_items)) AS with_stats,
    count(*) FILTER (match_id IN (SELECT match_id FROM shots)) AS with_shots,
    count(*) FILTER (list_contains(json_type(doc, '$.content.playerStats.*'), 'OBJECT')) AS with_player_stats
FROM matches LEFT JOIN starters USING (match_id)
GROUP BY parent_league_id, season
