SELECT match_id, shot_no, TRY_CAST(shot->>'id' AS BIGINT) AS shot_id, team_id,
    CASE team_id WHEN home_team_id THEN 'home' WHEN away_team_id THEN 'away' END AS side,
    player_id, json_value(shot, '$.playerName')->>'$' AS player_name, event_type,
    TRY_CAST(shot->>'min' AS INTEGER) AS minute, TRY_CAST(shot->>'minAdded' AS INTEGER) AS minute_added,
    [n FOR n IN [TRY_CAST(shot->>'x' AS DOUBLE)] IF isfinite(n)][1] AS x,
    [n FOR n IN [TRY_CAST(shot->>'y' AS DOUBLE)] IF isfinite(n)][1] AS y,
    CASE shot->>'isBlocked' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_blocked,
    CASE shot->>'isOnTarget' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_on_target,
    CASE shot->>'isOwnGoal' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_own_goal,
    expected_goals,
    [n FOR n IN [TRY_CAST(shot->>'expectedGoalsOnTarget' AS DOUBLE)] IF isfinite(n)][1] AS expected_goals_on_target,
    json_value(shot, '$.shotType')->>'$' AS shot_type, json_value(shot, '$.situation')->>'$' AS situation,
    json_value(shot, '$.period')->>'$' AS period, TRY_CAST(shot->>'keeperId' AS BIGINT) AS keeper_id
FROM shots JOIN matches USING (match_id)
