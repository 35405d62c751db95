WITH $seasonal_naive
SELECT id, greatest(round_even(coalesce(pred, 0), 0), 0)::BIGINT AS unit_sales
FROM forecast_requests LEFT JOIN seasonal_naive USING (item_nbr, store_nbr, date)
