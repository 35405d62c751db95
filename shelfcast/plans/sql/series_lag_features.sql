WITH $panel
SELECT item_nbr, store_nbr, date, $lag_columns
FROM panel
WINDOW by_series AS (PARTITION BY item_nbr, store_nbr ORDER BY date)
