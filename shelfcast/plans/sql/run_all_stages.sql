WITH $features
SELECT 'train_features' AS output_name, 1 AS stage, count(*) AS n_rows, count(DISTINCT series_id) AS n_series,
       min(date) AS first_date, max(date) AS last_date
FROM train
UNION ALL
SELECT 'future_features', 1, count(*), count(DISTINCT series_id), min(date), max(date) FROM future
UNION ALL
SELECT 'validation_forecast', 2, count(*), count(DISTINCT series_id), min(date), max(date) FROM validation
UNION ALL
SELECT 'future_forecast', 3, count(*), count(DISTINCT series_id), min(date), max(date)
FROM future WHERE date >= DATE '2017-01-01'
UNION ALL
SELECT 'submission', 3, count(*), NULL, NULL, NULL FROM forecast_requests
