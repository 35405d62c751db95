winners AS (
    SELECT date, store_nbr, item_nbr, id, onpromotion,
           CASE WHEN NOT isnan(unit_sales) THEN unit_sales END AS known,
           coalesce(known, 0)::FLOAT AS net,
           greatest(net, 0)::DOUBLE AS units
    FROM daily_sales
    QUALIFY row_number() OVER (PARTITION BY item_nbr, store_nbr, date ORDER BY id DESC) = 1
),
sold AS (SELECT * FROM winners WHERE date >= DATE '2016-01-01')
