WITH $history,
ratios AS (
    SELECT item_nbr, store_nbr, date, units / avg(units) OVER around AS ratio
    FROM history
    WINDOW around AS (PARTITION BY item_nbr, store_nbr ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
    QUALIFY count(*) OVER around = 7 AND max(units) OVER around > 0
)
SELECT item_nbr, store_nbr, (isodow(date) - 1)::INT AS day_of_week, count(*) AS n_days, avg(ratio) AS seasonal_index
FROM ratios GROUP BY ALL
