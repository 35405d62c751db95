WITH $timeline,
$filled_traffic
SELECT * FROM traffic_lags
