$families,
backtest AS (
    SELECT o.item_nbr, o.store_nbr, o.date AS origin, o.days_ahead, family, weight, a.units AS actual,
           unnest(['naive', 'seasonal_naive']) AS model_name, unnest([o.units, coalesce(s.units, 0)]) AS forecast
    FROM (SELECT *, unnest(range(1, horizon + 1))::INT AS days_ahead FROM origins) o
    JOIN families f ON f.item_nbr = o.item_nbr
    JOIN history a ON a.item_nbr = o.item_nbr AND a.store_nbr = o.store_nbr AND a.date = o.date + o.days_ahead
    LEFT JOIN history s ON s.item_nbr = o.item_nbr AND s.store_nbr = o.store_nbr
        AND s.date = o.date + o.days_ahead - 7 * ceil(o.days_ahead / 7)::INT
),
errors AS (SELECT *, pow(ln(1 + forecast) - ln(1 + actual), 2) AS squared FROM backtest)
