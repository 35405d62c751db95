WITH $history,
origins AS (SELECT *, 16 AS horizon FROM history WHERE age >= 16),
$backtest
SELECT model_name, days_ahead, count(*) AS n_rows, sqrt(sum(weight * squared) / sum(weight)) AS nwrmsle
FROM errors GROUP BY model_name, days_ahead
