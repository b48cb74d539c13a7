SELECT match_id, match_status, home_score, away_score,
    CASE doc->>'$.header.status.awarded' WHEN 'true' THEN true WHEN 'false' THEN false END AS awarded,
    coalesce(json_value(info, '$.Referee.text')->>'$', json_value(info, '$.Referee.name')->>'$') AS referee,
    json_value(info, '$.Stadium.country')->>'$' AS stadium_country,
    [json_value(e, '$.goalDescription')->>'$' FOR e IN events IF (e->>'type') = 'Goal'] AS goal_descriptions,
    [json_value(e, '$.halfStrShort')->>'$' FOR e IN events IF (e->>'type') = 'Half'] AS half_markers
FROM (SELECT *, doc->'$.content.matchFacts.events.events[*]' AS events FROM matches)
