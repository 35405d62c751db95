WITH $history,
$coming_days,
weekdays AS (SELECT item_nbr, isodow(date) AS weekday, sum(units) / 4 AS mean FROM history WHERE age < 28 GROUP BY ALL),
shares AS (
    SELECT item_nbr, store_nbr,
           coalesce(sum(units) / nullif(sum(sum(units)) OVER (PARTITION BY item_nbr), 0), 0) AS store_share
    FROM history WHERE age < 28 GROUP BY item_nbr, store_nbr
)
SELECT c.item_nbr, c.store_nbr, date, coalesce(mean, 0) AS item_pred, store_share, item_pred * store_share AS pred
FROM coming_days c JOIN shares USING (item_nbr, store_nbr)
LEFT JOIN weekdays w ON w.item_nbr = c.item_nbr AND w.weekday = isodow(date)
