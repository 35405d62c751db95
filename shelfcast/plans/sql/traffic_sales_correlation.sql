WITH $history,
$filled_traffic,
totals AS (SELECT store_nbr, date, sum(units) AS total FROM sold GROUP BY ALL)
SELECT s.store_nbr, lag_days, count(*) AS n_pairs,
       CASE WHEN count(*) >= 3 AND count(DISTINCT total) > 1 AND count(DISTINCT transactions) > 1
            THEN corr(total, transactions) END AS correlation
FROM (SELECT *, unnest([0, 16, 21, 30, 60, 120]) AS lag_days FROM totals) s
JOIN filled_traffic t ON t.store_nbr = s.store_nbr AND t.date = s.date - lag_days
WHERE transactions IS NOT NULL
GROUP BY s.store_nbr, lag_days
