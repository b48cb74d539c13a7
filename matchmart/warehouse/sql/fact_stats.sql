SELECT match_id, home_team_id, away_team_id, period, stat_category, stat_key, stat_name, home_value, away_value,
    is_highlighted
FROM stat_items JOIN matches USING (match_id)
