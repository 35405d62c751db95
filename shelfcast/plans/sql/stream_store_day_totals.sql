WITH $winners,
totals AS (SELECT store_nbr, date, count(*) AS n, sum(units) AS total FROM sold GROUP BY ALL),
counts AS (
    SELECT store_nbr, date, max(transactions) AS transactions FROM store_traffic WHERE date >= DATE '2016-01-01'
    GROUP BY ALL
)
SELECT store_nbr, date, coalesce(n, 0) AS n_items, coalesce(total, 0) AS sold_units, transactions,
       CASE WHEN transactions > 0 THEN sold_units / transactions END AS units_per_transaction
FROM totals FULL JOIN counts USING (store_nbr, date)
