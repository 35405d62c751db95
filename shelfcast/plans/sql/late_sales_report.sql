WITH arrivals AS (
    SELECT store_nbr, max(date) OVER (ORDER BY id) - date AS delay,
           id > min(id) OVER (PARTITION BY date, store_nbr, item_nbr) AS restates
    FROM (SELECT DISTINCT id, date, store_nbr, item_nbr FROM daily_sales)
)
SELECT store_nbr, count(*) AS n_rows, count(*) FILTER (restates) AS n_restatements,
       count(*) FILTER (delay > 0) AS n_late,
       count(*) FILTER (delay > 16) AS n_beyond_horizon, max(delay)::INT AS max_delay
FROM arrivals GROUP BY store_nbr
