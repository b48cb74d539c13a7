SELECT * FROM statistics_mart
