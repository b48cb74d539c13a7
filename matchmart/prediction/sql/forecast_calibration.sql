SELECT model_name, outcome, least(floor(chance * 10), 9)::INTEGER AS band, count(*) AS forecasts,
    count(*) FILTER (outcome = actual) AS occurred, avg(chance) AS avg_chance, occurred / count(*) AS observed_rate
FROM (
    SELECT *, unnest(['home_win', 'draw', 'away_win']) AS outcome, unnest([p_home, p_draw, p_away]) AS chance
    FROM final_forecasts
)
GROUP BY model_name, outcome, band
