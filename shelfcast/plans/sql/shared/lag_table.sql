$history,
lag_table AS (
    SELECT *, $lag_columns
    FROM (SELECT item_nbr, store_nbr, date, net::FLOAT AS unit_sales, promoted AS onpromotion FROM history)
    WINDOW by_series AS (PARTITION BY item_nbr, store_nbr ORDER BY date)
)
