WITH $winners,
ranked AS (
    SELECT item_nbr, count(*) AS item_rows, (row_number() OVER (ORDER BY count(*) DESC, item_nbr))::INT AS item_rank
    FROM sold GROUP BY item_nbr
)
SELECT item_nbr, store_nbr, date, net AS unit_sales, coalesce(onpromotion, false) AS onpromotion, item_rows, item_rank
FROM sold JOIN ranked USING (item_nbr) WHERE item_rank <= 1000
