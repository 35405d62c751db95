WITH $history,
sales AS (
    SELECT item_nbr, store_nbr, units, date - coalesce(lag(date) OVER in_order, first_date - 1) AS gap,
           (CASE WHEN row_number() OVER in_order = 1 THEN 1 ELSE 0.1 END)
               * pow(0.9, count(*) OVER (PARTITION BY item_nbr, store_nbr) - row_number() OVER in_order) AS share
    FROM history WHERE units > 0
    WINDOW in_order AS (PARTITION BY item_nbr, store_nbr ORDER BY date)
)
SELECT item_nbr, store_nbr, count(units) AS selling_days, sum(share * units) AS sale_size, sum(share * gap) AS sale_gap,
       coalesce(sum(share * units) / sum(share * gap), 0) AS pred
FROM series LEFT JOIN sales USING (item_nbr, store_nbr) GROUP BY item_nbr, store_nbr
