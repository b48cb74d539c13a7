WITH lists AS (SELECT file_name, CASE WHEN json_valid(content) THEN content->'$[*]' END AS listed FROM team_files),
elements AS (SELECT *, unnest(listed) AS team, generate_subscripts(listed, 1)::INTEGER AS record_no FROM lists)
SELECT file_name, record_no, TRY_CAST(team->>'id' AS BIGINT) AS team_id, json_value(team, '$.name')->>'$' AS team_name,
    json_value(team, '$.season')->>'$' AS season, json_value(team, '$.countryCode')->>'$' AS country_code,
    json_value(team, '$.venue.name')->>'$' AS venue_name,
    [n FOR n IN [TRY_CAST(team->>'$.venue.lat' AS DOUBLE)] IF isfinite(n)][1] AS venue_lat,
    TRY_CAST(team->>'$.venue.capacity' AS INTEGER) AS capacity, json_value(team, '$.colors[0]')->>'$' AS first_color
FROM elements WHERE json_type(team) = 'OBJECT'
