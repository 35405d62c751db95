WITH $history,
$families,
centred AS (
    SELECT family, item_nbr, store_nbr, age, ln(1 + units) - avg(ln(1 + units)) OVER own AS z,
           min(units) OVER own < max(units) OVER own AS varies
    FROM history JOIN families USING (item_nbr)
    WINDOW own AS (PARTITION BY item_nbr, store_nbr)
),
spread AS (SELECT family, CASE WHEN bool_or(varies) THEN sum(z * z) END AS squares FROM centred GROUP BY family)
SELECT a.family, a.lag_days, count(*) AS n_pairs, sum(a.z * b.z) / any_value(squares) AS autocorrelation
FROM (SELECT *, unnest(range(1, 121))::INT AS lag_days FROM centred) a
JOIN centred b ON b.item_nbr = a.item_nbr AND b.store_nbr = a.store_nbr AND b.age = a.age + a.lag_days
JOIN spread ON spread.family = a.family
GROUP BY a.family, a.lag_days
