WITH $history,
$families,
$store_holidays,
means AS (
    SELECT family,
           CASE WHEN holiday_national = 1 THEN 'national' WHEN holiday_regional = 1 THEN 'regional'
                WHEN holiday_local = 1 THEN 'local' ELSE 'ordinary' END AS day_kind,
           count(*) AS n_days, avg(units) AS mean_units
    FROM history JOIN families USING (item_nbr) JOIN store_holidays USING (store_nbr, date) GROUP BY ALL
)
SELECT m.*, m.mean_units / nullif(o.mean_units, 0) AS lift
FROM means m LEFT JOIN means o ON o.family = m.family AND o.day_kind = 'ordinary'
