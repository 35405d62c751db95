WITH $delivered_lines,
$winners,
sale_lines AS (
    SELECT date, store_nbr, item_nbr, coalesce(nullif(unit_sales, 0), 0)::FLOAT AS units,
           coalesce(onpromotion, false) AS promoted
    FROM delivered_lines
    WHERE kind = 'sales' AND fault IS NULL
),
keyed AS (
    SELECT date, store_nbr, item_nbr, count(*) AS n_lines, count(DISTINCT (units, promoted)) AS n_versions,
           CASE WHEN n_versions = 1 THEN any_value(units) END AS unit_sales,
           CASE WHEN n_versions = 1 THEN any_value(promoted) END AS onpromotion
    FROM sale_lines
    GROUP BY date, store_nbr, item_nbr
)
SELECT k.*, w.net AS stored_units,
       CASE WHEN w.id IS NOT NULL THEN coalesce(w.onpromotion, false) END AS stored_promotion,
       CASE WHEN n_versions > 1 THEN 'conflict'
            WHEN w.id IS NULL THEN 'new'
            WHEN k.unit_sales = stored_units AND k.onpromotion = stored_promotion THEN 'same'
            ELSE 'differs' END AS status
FROM keyed k
LEFT JOIN winners w USING (date, store_nbr, item_nbr)
