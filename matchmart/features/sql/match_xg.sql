WITH marked AS (
    SELECT match_id, g.team_id, shot, expected_goals, s.team_id = g.team_id AND NOT own_goal AS is_ours
    FROM games g JOIN shots s USING (match_id)
),
sums AS (
    SELECT match_id, team_id, count(*) FILTER (is_ours)::INTEGER AS shots,
        count(*) FILTER (is_ours AND (shot->>'isOnTarget') = 'true')::INTEGER AS shots_on_target,
        coalesce(sum(expected_goals) FILTER (is_ours AND (shot->>'situation') IS DISTINCT FROM 'Penalty'), 0)
            AS non_penalty_xg_for
    FROM marked GROUP BY ALL
)
SELECT match_id, team_id, side, goals_for, goals_against, shots, shots_on_target, xg_for, non_penalty_xg_for, xg_against
FROM games_with_xg LEFT JOIN sums USING (match_id, team_id)
