WITH $holdout_errors,
graded AS (
    SELECT *, unnest(['family_type', 'family', 'type', 'total']) AS grain
    FROM errors LEFT JOIN stores USING (store_nbr) WHERE model_name = 'seasonal_naive'
)
SELECT grain, CASE WHEN grain LIKE 'family%' THEN family ELSE 'all' END AS family,
       CASE WHEN grain LIKE '%type' THEN coalesce(type, 'unknown') ELSE 'all' END AS store_type,
       count(*) AS n_rows, sum(actual) AS actual_units, sum(forecast) AS forecast_units,
       sqrt(sum(weight * squared) / sum(weight)) AS nwrmsle
FROM graded GROUP BY 1, 2, 3
