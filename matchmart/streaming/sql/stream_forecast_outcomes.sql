SELECT forecast_id, match_id, model_name, issued_at, kickoff, predicted, actual, predicted = actual AS correct
FROM valid_forecasts
