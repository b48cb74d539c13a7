SELECT match_id, side AS team_side, team_id, team_name, country_code, stadium_name, stadium_city,
    attendance AS stadium_capacity, stadium_lat, stadium_lon
FROM sides WHERE side = 'home'
UNION ALL
SELECT match_id, side, team_id, team_name, country_code, NULL, NULL, NULL, NULL, NULL FROM sides WHERE side = 'away'
