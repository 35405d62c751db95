WITH $corrected_sales,
old_rows AS (
    WITH $lag_table
    SELECT item_nbr, store_nbr, date, unit_sales, COLUMNS('sales_lag_.*') FROM lag_table
),
new_rows AS (
    WITH daily_sales AS (SELECT * FROM corrected_sales),
    $lag_table
    SELECT item_nbr, store_nbr, date, unit_sales, COLUMNS('sales_lag_.*') FROM lag_table
)
SELECT changed.*, CASE WHEN o.unit_sales IS NULL THEN 'insert' ELSE 'update' END AS change_kind
FROM (SELECT * FROM new_rows EXCEPT SELECT * FROM old_rows) changed
LEFT JOIN old_rows o USING (item_nbr, store_nbr, date)
