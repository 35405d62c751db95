WITH used AS (SELECT item_nbr, store_nbr FROM daily_sales UNION SELECT item_nbr, store_nbr FROM forecast_requests),
checks(check_name, violations) AS (
    SELECT 'sales_repeats', count(*) - count(DISTINCT id) FROM daily_sales
    UNION ALL SELECT 'sales_conflicts', count(*)
        FROM (SELECT 1 FROM daily_sales GROUP BY date, store_nbr, item_nbr HAVING min(id) < max(id))
    UNION ALL SELECT 'sales_missing_units', count(DISTINCT id) FROM daily_sales
        WHERE unit_sales IS NULL OR isnan(unit_sales)
    UNION ALL SELECT 'sales_negative_units', count(DISTINCT id) FROM daily_sales WHERE unit_sales < 0
    UNION ALL SELECT 'request_conflicts', count(*)
        FROM (SELECT 1 FROM forecast_requests GROUP BY date, store_nbr, item_nbr HAVING min(id) < max(id))
    UNION ALL SELECT 'requests_in_history', count(*) FROM forecast_requests
        WHERE date <= (SELECT max(date) FROM daily_sales)
    UNION ALL SELECT 'unlisted_items', count(DISTINCT item_nbr) FROM used ANTI JOIN products USING (item_nbr)
    UNION ALL SELECT 'unlisted_stores', count(DISTINCT store_nbr) FROM used ANTI JOIN stores USING (store_nbr)
    UNION ALL SELECT 'traffic_repeats', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_traffic))
        FROM store_traffic
    UNION ALL SELECT 'traffic_conflicts', count(*)
        FROM (SELECT 1 FROM store_traffic GROUP BY date, store_nbr HAVING min(transactions) < max(transactions))
    UNION ALL SELECT 'stores_without_traffic', count(*)
        FROM stores WHERE store_nbr NOT IN (SELECT store_nbr FROM store_traffic WHERE transactions IS NOT NULL)
    UNION ALL SELECT 'holiday_bad_type', count(*) FROM holiday_events
        WHERE type IS NULL OR type NOT IN ('Holiday', 'Additional', 'Bridge', 'Transfer', 'Event', 'Work Day')
    UNION ALL SELECT 'holiday_bad_locale', count(*) FROM holiday_events
        WHERE locale IS NULL OR locale NOT IN ('National', 'Regional', 'Local')
)
SELECT *, violations = 0 AS passed FROM checks
