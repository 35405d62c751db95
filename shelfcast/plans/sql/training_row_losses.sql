WITH $features
SELECT store_nbr,
       CASE WHEN sales_lag_120 IS NULL THEN 'warm_up'
            WHEN family IS NULL OR class IS NULL THEN 'item'
            WHEN type IS NULL OR cluster IS NULL THEN 'store'
            WHEN transactions_lag_120 IS NULL THEN 'traffic'
            ELSE 'kept' END AS outcome,
       count(*) AS n_rows, count(DISTINCT item_nbr) AS n_series
FROM features WHERE date < (SELECT cutoff FROM bounds) GROUP BY ALL
