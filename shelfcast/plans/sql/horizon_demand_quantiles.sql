WITH $history,
runs AS (
    SELECT item_nbr, store_nbr, sum(units) OVER run AS total
    FROM history
    WINDOW run AS (PARTITION BY item_nbr, store_nbr ORDER BY date ROWS 15 PRECEDING)
    QUALIFY count(*) OVER run = 16
),
ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY item_nbr, store_nbr ORDER BY total)
                  // count(*) OVER (PARTITION BY item_nbr, store_nbr) AS reached
    FROM runs
)
SELECT item_nbr, store_nbr, count(*) AS n_runs, min(total) FILTER (reached >= 10) AS p10,
       min(total) FILTER (reached >= 50) AS p50, min(total) FILTER (reached >= 90) AS p90
FROM ranked GROUP BY item_nbr, store_nbr
