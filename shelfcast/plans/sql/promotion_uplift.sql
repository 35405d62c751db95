WITH $winners,
usual AS (SELECT item_nbr, store_nbr, avg(units) AS mean FROM sold WHERE units > 0 AND NOT onpromotion GROUP BY ALL)
SELECT item_nbr, count(DISTINCT store_nbr) AS n_stores, count(*) AS promo_days, sum(units) AS promo_units,
       sum(mean) AS expected_units, sum(units) / sum(mean) AS uplift
FROM sold JOIN usual USING (item_nbr, store_nbr) WHERE units > 0 AND onpromotion GROUP BY item_nbr
