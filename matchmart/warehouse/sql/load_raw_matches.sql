SELECT landing_id, source_file, loaded_at,
    TRY_CAST(regexp_extract(source_file, '([0-9]+)\.json$', 1) AS BIGINT) AS file_match_id,
    match_id, match_name, match_round, TRY_CAST(match_round AS INTEGER) AS round_number,
    json_value(general, '$.teamColors.darkMode.home')->>'$' AS team_color_dark_home,
    json_value(general, '$.teamColors.darkMode.away')->>'$' AS team_color_dark_away,
    json_value(general, '$.teamColors.lightMode.home')->>'$' AS team_color_light_home,
    json_value(general, '$.teamColors.lightMode.away')->>'$' AS team_color_light_away,
    json_value(general, '$.teamColors.fontDarkMode.home')->>'$' AS font_color_dark_home,
    json_value(general, '$.teamColors.fontDarkMode.away')->>'$' AS font_color_dark_away,
    json_value(general, '$.teamColors.fontLightMode.home')->>'$' AS font_color_light_home,
    json_value(general, '$.teamColors.fontLightMode.away')->>'$' AS font_color_light_away,
    league_id, league_name, json_value(general, '$.leagueRoundName')->>'$' AS league_round_name,
    parent_league_id, parent_league_name, country_code, home_team_id, home_team_name, away_team_id, away_team_name,
    json_value(general, '$.coverageLevel')->>'$' AS coverage_level,
    json_value(general, '$.matchTimeUTC')->>'$' AS match_time_utc, kickoff,
    CASE general->>'started' WHEN 'true' THEN true WHEN 'false' THEN false END AS started,
    CASE general->>'finished' WHEN 'true' THEN true WHEN 'false' THEN false END AS finished
FROM landings WHERE json_type(general) = 'OBJECT'
