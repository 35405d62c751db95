coming_days AS (
    SELECT item_nbr, store_nbr, last_date + days_ahead AS date, days_ahead
    FROM (SELECT *, unnest(range(1, 17))::INT AS days_ahead FROM history WHERE age = 0)
)
