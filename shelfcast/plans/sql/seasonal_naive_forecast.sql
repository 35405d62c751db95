WITH $seasonal_naive
SELECT * FROM seasonal_naive
