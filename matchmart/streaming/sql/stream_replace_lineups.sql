SELECT match_id, side, role, entry_no, landing_id, team_id, player_id, player_name, rating
FROM lineup_entries JOIN matches USING (match_id)
