WITH $winners,
aged AS (SELECT *, max(date) OVER (PARTITION BY item_nbr, store_nbr) - date AS age FROM sold),
states AS (
    SELECT item_nbr, store_nbr, min(date) AS first_date, max(date) AS last_date,
           map(list(age), list(net)) AS by_age, sum(net::DOUBLE) FILTER (age < 28) AS units_28
    FROM aged GROUP BY item_nbr, store_nbr
)
SELECT item_nbr, store_nbr, first_date, last_date,
       list_transform([6, 5, 4, 3, 2, 1, 0], lambda age: coalesce(by_age[age], 0)::FLOAT) AS last_week, units_28
FROM states
