WITH $history
SELECT item_nbr || '_' || store_nbr AS series_id, item_nbr, store_nbr, min(date) AS first_date,
       max(date) FILTER (net > 0) AS last_sale_date, count(*)::INT AS n_days,
       count(*) FILTER (net > 0) AS selling_days, count(*) FILTER (promoted) AS promo_days,
       sum(units) AS sold_units, sum(units - net) AS returned_units,
       count(*) / nullif(count(*) FILTER (net > 0), 0) AS mean_interval
FROM history GROUP BY item_nbr, store_nbr
