WITH $winners,
graded AS (SELECT *, unnest(['city', 'state', 'chain']) AS grain FROM sold LEFT JOIN stores USING (store_nbr))
SELECT date_trunc('week', date)::DATE AS week_start, grain,
       CASE WHEN grain = 'chain' THEN 'all' ELSE coalesce(state, 'unknown') END AS state,
       CASE WHEN grain = 'city' THEN coalesce(city, 'unknown') ELSE 'all' END AS city,
       sum(units) AS sold_units, coalesce(sum(units) FILTER (onpromotion), 0) AS promo_units,
       sum(units - net) AS returned_units, count(DISTINCT store_nbr) AS n_stores, count(DISTINCT item_nbr) AS n_items
FROM graded GROUP BY 1, 2, 3, 4
