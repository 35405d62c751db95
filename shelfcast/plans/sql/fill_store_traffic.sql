WITH $timeline,
$filled_traffic
SELECT * FROM filled_traffic
