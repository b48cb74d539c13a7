WITH starters AS (
    SELECT match_id, list(player_id ORDER BY entry_no) FILTER (side = 'home') AS home_ids,
        list(player_id ORDER BY entry_no) FILTER (side = 'away') AS away_ids
    FROM lineup_entries WHERE role = 'starter' GROUP BY ALL
)
SELECT match_id, match_name, match_round, kickoff AS match_time_utc, league_id, home_team_id, away_team_id,
    home_score, away_score, home_formation, away_formation, country_code, match_status,
    coalesce(home_ids, []) AS home_lineup, coalesce(away_ids, []) AS away_lineup
FROM matches LEFT JOIN starters USING (match_id)
