WITH $holdout_errors
SELECT model_name, count(*) AS n_rows, sum(weight) AS total_weight, sqrt(sum(weight * squared) / sum(weight)) AS nwrmsle
FROM errors GROUP BY model_name
