$timeline,
observed AS (
    SELECT *
    FROM (
        SELECT 1 AS precedence, id, date, store_nbr, item_nbr, unit_sales, onpromotion FROM daily_sales
        UNION ALL
        SELECT 2, id, date, store_nbr, item_nbr, 0, onpromotion FROM forecast_requests
    )
    WHERE date >= DATE '2016-01-01'
    QUALIFY row_number() OVER (PARTITION BY item_nbr, store_nbr, date ORDER BY precedence, id DESC) = 1
),
panel AS (
    SELECT s.item_nbr || '_' || s.store_nbr AS series_id, s.item_nbr, s.store_nbr, c.date,
           (CASE WHEN NOT isnan(o.unit_sales) THEN o.unit_sales ELSE 0 END)::FLOAT AS unit_sales,
           coalesce(o.onpromotion, false) AS onpromotion,
           CASE WHEN o.unit_sales > 0 AND NOT isnan(o.unit_sales) THEN ln(1 + o.unit_sales::DOUBLE) ELSE 0 END
               AS unit_sales_log1p
    FROM (SELECT item_nbr, store_nbr, min(date) AS first_date FROM observed GROUP BY ALL) s
    JOIN calendar c ON c.date >= s.first_date
    LEFT JOIN observed o ON o.item_nbr = s.item_nbr AND o.store_nbr = s.store_nbr AND o.date = c.date
)
