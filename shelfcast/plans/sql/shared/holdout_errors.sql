$history,
origins AS (SELECT *, 17 AS horizon FROM history WHERE age = 17),
$backtest
