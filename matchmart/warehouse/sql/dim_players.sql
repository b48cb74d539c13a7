SELECT match_id, team_id, team_name, side, role, player_id, player_name, first_name, last_name,
    TRY_CAST(entry->>'age' AS INTEGER) AS age, json_value(entry, '$.countryName')->>'$' AS country_name, country_code,
    position_id, usual_position_id, shirt_number, rating,
    CASE role WHEN 'sub' THEN came_on END AS sub_in_time, CASE role WHEN 'starter' THEN went_off END AS sub_out_time,
    unavailability_type,
    CASE role WHEN 'unavailable' THEN json_value(entry, '$.unavailability.expectedReturn')->>'$' END AS expected_return
FROM lineup_entries
