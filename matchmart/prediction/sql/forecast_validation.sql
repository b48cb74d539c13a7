SELECT model_name, season, count(*) AS forecasts, count(*) FILTER (predicted = actual) AS correct,
    correct / count(*) AS accuracy,
    -avg(ln(greatest(CASE actual WHEN 'home_win' THEN p_home WHEN 'draw' THEN p_draw ELSE p_away END, 1e-15)))
        AS log_loss,
    avg((p_home - (actual = 'home_win')::INTEGER) ** 2 + (p_draw - (actual = 'draw')::INTEGER) ** 2
        + (p_away - (actual = 'away_win')::INTEGER) ** 2) AS brier
FROM final_forecasts
GROUP BY model_name, season
