WITH $winners,
$families,
paired AS (
    SELECT *, coalesce(max(units) OVER (
        PARTITION BY item_nbr, store_nbr ORDER BY date
            RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND INTERVAL 21 DAYS PRECEDING
    ), 0) AS forecast
    FROM sold
)
SELECT date, family, count(*) AS n_rows, sqrt(sum(weight * pow(ln(1 + forecast) - ln(1 + units), 2)) / sum(weight))
       AS nwrmsle
FROM paired JOIN families USING (item_nbr) WHERE date >= DATE '2017-01-01' GROUP BY date, family
