WITH forecast_requests AS (SELECT * EXCLUDE (unit_sales) FROM daily_sales WHERE false),
$features
SELECT * FROM future
