WITH $holdout_errors,
losses AS (
    SELECT family, item_nbr, store_nbr, round(sum(weight * squared), 6) AS loss
    FROM errors WHERE model_name = 'seasonal_naive' GROUP BY ALL
)
SELECT family, (row_number() OVER (PARTITION BY family ORDER BY loss DESC, item_nbr, store_nbr))::INT AS loss_rank,
       item_nbr, store_nbr, loss
FROM losses QUALIFY loss_rank <= 10
