WITH $history,
$families,
paydays AS (SELECT date AS payday FROM calendar WHERE day(date) IN (1, 15)),
days AS (
    SELECT family, units, (date - payday)::INT AS days_since_payday, avg(units) OVER (PARTITION BY family) AS overall
    FROM history JOIN families USING (item_nbr) ASOF JOIN paydays ON date >= payday
)
SELECT family, days_since_payday, count(*) AS n_days, avg(units) AS mean_units,
       avg(units) / nullif(any_value(overall), 0) AS lift
FROM days GROUP BY family, days_since_payday
