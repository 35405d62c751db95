$history,
$coming_days,
seasonal_naive AS (
    SELECT c.item_nbr, c.store_nbr, c.date, days_ahead, s.date AS source_date, coalesce(h.net, 0) AS pred
    FROM coming_days c
    JOIN (SELECT last_date - unnest(range(7))::INT AS date FROM bounds) s ON isodow(s.date) = isodow(c.date)
    LEFT JOIN history h ON h.item_nbr = c.item_nbr AND h.store_nbr = c.store_nbr AND h.date = s.date
)
