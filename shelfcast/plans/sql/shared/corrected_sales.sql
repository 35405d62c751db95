corrected_sales AS (
    SELECT date, store_nbr, item_nbr, id, CASE WHEN NOT isnan(unit_sales) THEN unit_sales END AS unit_sales,
           onpromotion,
           CASE WHEN NOT corrects THEN 'kept' WHEN bool_and(corrects) OVER same_key THEN 'inserted' ELSE 'updated' END
               AS row_state
    FROM (SELECT *, false AS corrects FROM daily_sales UNION ALL SELECT *, true FROM sales_corrections)
    WINDOW same_key AS (PARTITION BY date, store_nbr, item_nbr)
    QUALIFY row_number() OVER (same_key ORDER BY corrects DESC, id DESC) = 1
)
