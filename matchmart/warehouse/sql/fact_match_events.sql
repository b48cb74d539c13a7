SELECT match_id, event_no, event_type, TRY_CAST(event->>'eventId' AS BIGINT) AS event_id,
    TRY_CAST(event->>'time' AS INTEGER) AS minute, TRY_CAST(event->>'overloadTime' AS INTEGER) AS minute_added,
    json_value(event, '$.timeStr')->>'$' AS minute_label, side, TRY_CAST(event->>'$.player.id' AS BIGINT) AS player_id,
    json_value(event, '$.player.name')->>'$' AS player_name,
    TRY_CAST(event->>'assistPlayerId' AS BIGINT) AS assist_player_id, card,
    TRY_CAST(event->>'$.swap[0].id' AS BIGINT) AS player_on_id,
    TRY_CAST(event->>'$.swap[1].id' AS BIGINT) AS player_off_id,
    TRY_CAST(event->>'$.newScore[0]' AS INTEGER) AS new_home_score,
    TRY_CAST(event->>'$.newScore[1]' AS INTEGER) AS new_away_score,
    TRY_CAST(event->>'minutesAddedInput' AS INTEGER) AS announced_minutes,
    coalesce((event->>'ownGoal') = 'true', false) AS own_goal
FROM match_events
