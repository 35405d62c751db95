WITH $history,
peers AS (SELECT item_nbr, family, ln(1 + units) AS y FROM history LEFT JOIN products USING (item_nbr) WHERE age < 28),
by_item AS (SELECT item_nbr, count(*) AS n, avg(y) AS m FROM peers GROUP BY item_nbr),
by_family AS (SELECT family, count(*) AS n, avg(y) AS m FROM peers GROUP BY family)
SELECT id, CASE WHEN i.n > 0 THEN 'item' WHEN f.n > 0 THEN 'family' ELSE 'all' END AS basis,
       coalesce(i.n, f.n, (SELECT count(*) FROM peers)) AS peer_days,
       exp(coalesce(i.m, f.m, (SELECT avg(y) FROM peers), 0)) - 1 AS pred
FROM (SELECT * FROM forecast_requests ANTI JOIN series USING (item_nbr, store_nbr))
LEFT JOIN products USING (item_nbr) LEFT JOIN by_item i USING (item_nbr) LEFT JOIN by_family f USING (family)
