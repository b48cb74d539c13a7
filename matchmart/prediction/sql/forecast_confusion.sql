WITH picks AS (
    SELECT model_name, predicted AS picked, actual AS happened, unnest(['home_win', 'draw', 'away_win']) AS cell_row
    FROM final_forecasts
),
cells AS (SELECT *, unnest(['home_win', 'draw', 'away_win']) AS cell_column FROM picks)
SELECT model_name, cell_row AS predicted, cell_column AS actual,
    count(*) FILTER (picked = cell_row AND happened = cell_column) AS forecasts,
    forecasts / nullif(count(*) FILTER (picked = cell_row), 0) AS share_of_predicted,
    forecasts / nullif(count(*) FILTER (happened = cell_column), 0) AS share_of_actual
FROM cells
GROUP BY model_name, cell_row, cell_column
