lag(unit_sales, 16) OVER by_series AS sales_lag_16, lag(onpromotion::INT::FLOAT, 16) OVER by_series AS promo_lag_16,
lag(unit_sales, 21) OVER by_series AS sales_lag_21, lag(onpromotion::INT::FLOAT, 21) OVER by_series AS promo_lag_21,
lag(unit_sales, 30) OVER by_series AS sales_lag_30, lag(onpromotion::INT::FLOAT, 30) OVER by_series AS promo_lag_30,
lag(unit_sales, 60) OVER by_series AS sales_lag_60, lag(onpromotion::INT::FLOAT, 60) OVER by_series AS promo_lag_60,
lag(unit_sales, 120) OVER by_series AS sales_lag_120, lag(onpromotion::INT::FLOAT, 120) OVER by_series AS promo_lag_120
