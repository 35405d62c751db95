WITH past AS (
    SELECT * FROM daily_sales WHERE date >= DATE '2016-01-01' AND date < (SELECT min(date) FROM forecast_requests)
),
spans AS (
    SELECT item_nbr, store_nbr, (SELECT min(date) FROM forecast_requests) - min(date) AS days
    FROM past GROUP BY item_nbr, store_nbr
),
requested AS (
    SELECT item_nbr, store_nbr, count(*) AS n_requests, count(DISTINCT date) AS n_dates FROM forecast_requests
    GROUP BY ALL
)
SELECT requested.*, coalesce(days, 0)::INT AS history_days,
       CASE WHEN days >= 120 THEN 'full' WHEN days >= 1 THEN 'short'
            WHEN item_nbr NOT IN (SELECT item_nbr FROM past) THEN 'new_item'
            WHEN store_nbr NOT IN (SELECT store_nbr FROM past) THEN 'new_store'
            ELSE 'new_pair' END AS coverage
FROM requested LEFT JOIN spans USING (item_nbr, store_nbr)
