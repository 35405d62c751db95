families AS (
    SELECT item_nbr, coalesce(family, 'unknown') AS family,
           (CASE WHEN perishable THEN 1.25 ELSE 1 END)::DOUBLE AS weight
    FROM (SELECT DISTINCT item_nbr FROM daily_sales) LEFT JOIN products USING (item_nbr)
)
