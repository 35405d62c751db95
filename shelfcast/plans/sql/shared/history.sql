$winners,
bounds AS (SELECT max(date) AS last_date FROM daily_sales),
$calendar,
series AS (SELECT item_nbr, store_nbr, min(date) AS first_date FROM sold GROUP BY ALL),
history AS (
    SELECT s.item_nbr, s.store_nbr, c.date, s.first_date, c.last_date, (c.last_date - c.date)::INT AS age,
           coalesce(w.net, 0)::DOUBLE AS net, coalesce(w.units, 0) AS units, coalesce(w.onpromotion, false) AS promoted
    FROM series s
    JOIN calendar c ON c.date >= s.first_date
    LEFT JOIN sold w ON w.item_nbr = s.item_nbr AND w.store_nbr = s.store_nbr AND w.date = c.date
)
