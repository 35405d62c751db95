bounds AS (
    SELECT max(date) AS last_date, coalesce((SELECT min(date) FROM forecast_requests), max(date) - 15) AS cutoff
    FROM (SELECT date FROM daily_sales UNION ALL SELECT date FROM forecast_requests)
),
$calendar
