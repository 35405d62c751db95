WITH $history
SELECT item_nbr, store_nbr, date,
       avg(units) OVER (own RANGE BETWEEN 16 FOLLOWING AND 22 FOLLOWING) AS mean_7,
       avg(units) OVER (own RANGE BETWEEN 16 FOLLOWING AND 43 FOLLOWING) AS mean_28,
       avg(units) OVER (own RANGE BETWEEN 16 FOLLOWING AND 135 FOLLOWING) AS mean_120,
       min(age) FILTER (units > 0) OVER (own RANGE BETWEEN 16 FOLLOWING AND UNBOUNDED FOLLOWING) - age - 16
           AS days_since_sale,
       avg(units) OVER (PARTITION BY item_nbr ORDER BY age RANGE BETWEEN 16 FOLLOWING AND 43 FOLLOWING) AS item_mean_28
FROM history
WINDOW own AS (PARTITION BY item_nbr, store_nbr ORDER BY age)
