$panel,
$filled_traffic,
$store_holidays,
features AS (
    SELECT series_id, store_nbr, item_nbr, date, unit_sales, onpromotion, unit_sales_log1p,
           h.* EXCLUDE (store_nbr, date),
           $calendar_columns,
           $lag_columns,
           t.* EXCLUDE (store_nbr, date),
           family, class, coalesce(perishable, false) AS perishable, type, cluster
    FROM panel
    LEFT JOIN store_holidays h USING (store_nbr, date)
    LEFT JOIN traffic_lags t USING (store_nbr, date)
    LEFT JOIN products USING (item_nbr)
    LEFT JOIN stores USING (store_nbr)
    WINDOW by_series AS (PARTITION BY item_nbr, store_nbr ORDER BY date)
),
train AS (SELECT * FROM features WHERE date < (SELECT cutoff FROM bounds) AND COLUMNS(*) IS NOT NULL),
future AS (
    SELECT COLUMNS(lambda name: name NOT SIMILAR TO '.*_lag_.*|family|class|perishable|type|cluster'),
           coalesce(COLUMNS('.*_lag_.*'), 0)::FLOAT,
           family, coalesce(class, 0)::SMALLINT AS class, perishable, type, coalesce(cluster, 0)::TINYINT AS cluster
    FROM (SELECT * REPLACE (unit_sales_log1p::FLOAT AS unit_sales_log1p) FROM features)
    WHERE date >= (SELECT cutoff FROM bounds)
),
modelled AS (SELECT * FROM train WHERE date >= DATE '2017-01-01'),
fit AS (SELECT * FROM modelled WHERE date < (SELECT max(date) - 16 FROM modelled)),
validation AS (
    SELECT * FROM modelled
    WHERE date >= (SELECT max(date) - 16 FROM modelled) AND series_id IN (SELECT series_id FROM fit)
)
