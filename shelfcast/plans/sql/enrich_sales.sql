WITH $winners
SELECT item_nbr, store_nbr, date, net AS unit_sales, coalesce(onpromotion, false) AS onpromotion,
       $calendar_columns,
       family, class, coalesce(perishable, false) AS perishable, type, cluster, city, state
FROM sold LEFT JOIN products USING (item_nbr) LEFT JOIN stores USING (store_nbr)
