WITH $history,
open_days AS (SELECT DISTINCT store_nbr, date, true AS is_open FROM store_traffic WHERE transactions > 0),
zeros AS (
    SELECT *, age + row_number() OVER (PARTITION BY item_nbr, store_nbr ORDER BY date) AS run
    FROM history LEFT JOIN open_days USING (store_nbr, date) WHERE units = 0
)
SELECT item_nbr, store_nbr, min(date) AS run_start, max(date) AS run_end, count(*)::INT AS n_days,
       count(is_open)::INT AS open_days, min(age) = 0 AS ongoing
FROM zeros GROUP BY item_nbr, store_nbr, run HAVING count(*) >= 7
