WITH $features
SELECT DATE '2016-01-01' AS date_from, cutoff, last_date, 16 AS horizon, [16, 21, 30, 60, 120] AS lag_windows,
       (SELECT count(DISTINCT item_nbr) FROM panel) AS n_items,
       (SELECT count(DISTINCT series_id) FROM panel) AS n_series,
       (SELECT count(*) FROM panel) AS panel_rows,
       (SELECT count(*) FROM train) AS train_rows,
       (SELECT count(*) FROM future) AS future_rows,
       last_date - cutoff < 16 AS lags_cover_future
FROM bounds
