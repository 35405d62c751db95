WITH $holdout_errors,
means AS (SELECT item_nbr, store_nbr, avg(units) AS mean FROM history WHERE age BETWEEN 17 AND 44 GROUP BY ALL),
scores AS (
    SELECT item_nbr, store_nbr, model_name, sqrt(avg(squared)) AS rmsle FROM errors GROUP BY ALL
    UNION ALL
    SELECT item_nbr, store_nbr, 'mean_28', sqrt(avg(pow(ln(1 + mean) - ln(1 + units), 2)))
    FROM history JOIN means USING (item_nbr, store_nbr) WHERE age < 17 GROUP BY item_nbr, store_nbr
),
contenders AS (SELECT * FROM scores QUALIFY rmsle <= min(rmsle) OVER (PARTITION BY item_nbr, store_nbr) + 1e-9)
SELECT * FROM contenders
QUALIFY row_number() OVER (
    PARTITION BY item_nbr, store_nbr ORDER BY list_position(['naive', 'seasonal_naive', 'mean_28'], model_name)
) = 1
