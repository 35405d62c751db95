counts AS (
    SELECT store_nbr, date, max(transactions)::DOUBLE AS n
    FROM store_traffic WHERE date >= DATE '2016-01-01' AND transactions IS NOT NULL GROUP BY ALL
),
store_days AS (
    SELECT store_nbr, unnest((SELECT list(date) FROM calendar)) AS date
    FROM (SELECT DISTINCT store_nbr FROM store_traffic)
),
filled_traffic AS (
    SELECT d.store_nbr, d.date,
           CASE WHEN p.date < n.date THEN p.n + (n.n - p.n) * (d.date - p.date) / (n.date - p.date)
                ELSE coalesce(p.n, n.n) END AS transactions,
           CASE WHEN p.date = d.date THEN 'observed' WHEN p.date < n.date THEN 'interpolated'
                WHEN coalesce(p.n, n.n) IS NOT NULL THEN 'edge' ELSE 'none' END AS fill_kind
    FROM store_days d
    ASOF LEFT JOIN counts p ON p.store_nbr = d.store_nbr AND d.date >= p.date
    ASOF LEFT JOIN counts n ON n.store_nbr = d.store_nbr AND d.date <= n.date
),
traffic_lags AS (
    SELECT store_nbr, date,
           lag(transactions::FLOAT, 16) OVER by_store AS transactions_lag_16,
           lag(transactions::FLOAT, 21) OVER by_store AS transactions_lag_21,
           lag(transactions::FLOAT, 30) OVER by_store AS transactions_lag_30,
           lag(transactions::FLOAT, 60) OVER by_store AS transactions_lag_60,
           lag(transactions::FLOAT, 120) OVER by_store AS transactions_lag_120
    FROM filled_traffic
    WINDOW by_store AS (PARTITION BY store_nbr ORDER BY date)
)
