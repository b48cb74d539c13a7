SELECT * FROM player_mart
