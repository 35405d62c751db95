WITH $history,
$coming_days
SELECT item_nbr, store_nbr, c.date, days_ahead, net AS pred
FROM coming_days c JOIN history USING (item_nbr, store_nbr) WHERE age = 0
