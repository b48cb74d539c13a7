WITH lineups AS (
    SELECT match_id, g.team_id, kickoff, formation, list_sort(list(DISTINCT player_id)) AS players
    FROM lineup_entries JOIN games g USING (match_id, side)
    WHERE role = 'starter' AND player_id IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, lag(match_id) OVER career AS previous_match_id, lag(players) OVER career AS old_players,
        lag(formation) OVER career AS old_formation
    FROM lineups WINDOW career AS (PARTITION BY team_id ORDER BY kickoff, match_id)
)
SELECT match_id, team_id, previous_match_id, len(players)::INTEGER AS starters,
    len([p FOR p IN old_players IF list_contains(players, p)])::INTEGER AS kept,
    CASE WHEN old_players IS NOT NULL THEN [p FOR p IN players IF NOT list_contains(old_players, p)] END AS players_in,
    [p FOR p IN old_players IF NOT list_contains(players, p)] AS players_out,
    formation, formation != old_formation AS formation_changed
FROM compared
