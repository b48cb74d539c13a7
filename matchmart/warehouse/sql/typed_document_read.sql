SELECT landing_id, match_id, kickoff, stadium_name, attendance,
    [TRY_CAST(team->>'id' AS BIGINT) FOR team IN json_extract(doc, '$.header.teams[*]')] AS header_team_ids,
    [TRY_CAST(team->>'score' AS INTEGER) FOR team IN json_extract(doc, '$.header.teams[*]')] AS header_scores,
    len([kind FOR kind IN flatten([
        json_type(doc, '$.content.lineup.homeTeam.starters[*]'),
        json_type(doc, '$.content.lineup.awayTeam.starters[*]'),
        json_type(doc, '$.content.lineup.homeTeam.subs[*]'),
        json_type(doc, '$.content.lineup.awayTeam.subs[*]'),
        json_type(doc, '$.content.lineup.homeTeam.unavailable[*]'),
        json_type(doc, '$.content.lineup.awayTeam.unavailable[*]')
    ]) IF kind = 'OBJECT']) AS lineup_entries,
    len([kind FOR kind IN json_type(doc, '$.content.shotmap.shots[*]') IF kind = 'OBJECT']) AS shots,
    len([kind FOR kind IN json_type(doc, '$.content.matchFacts.events.events[*]') IF kind = 'OBJECT']) AS events,
    len([kind FOR kind IN json_type(doc, '$.content.playerStats.*') IF kind = 'OBJECT']) AS player_stat_records,
    len([kind FOR kind IN json_type(doc, '$.content.matchFacts.teamForm[*][*]') IF kind = 'OBJECT']) AS form_entries
FROM usable
