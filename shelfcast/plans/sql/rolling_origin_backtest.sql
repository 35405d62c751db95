WITH $history,
origins AS (SELECT *, 16 AS horizon FROM history WHERE age > 0 AND age % 16 = 0),
$backtest
SELECT origin, model_name, count(DISTINCT (item_nbr, store_nbr)) AS n_series,
       sqrt(sum(weight * squared) / sum(weight)) AS nwrmsle
FROM errors GROUP BY origin, model_name
