(isodow(date) - 1)::TINYINT AS day_of_week, day(date)::TINYINT AS day_of_month,
dayofyear(date)::SMALLINT AS day_of_year, weekofyear(date)::SMALLINT AS week_of_year,
month(date)::TINYINT AS month, quarter(date)::TINYINT AS quarter, year(date)::SMALLINT AS year,
(isodow(date) >= 6)::TINYINT AS is_weekend, (day(date) = 1)::TINYINT AS is_month_start,
(day(date + 1) = 1)::TINYINT AS is_month_end, (day(date) = 1)::TINYINT AS is_payday_1,
(day(date) = 15)::TINYINT AS is_payday_15, (day(date) IN (1, 15))::TINYINT AS is_payday_1_15,
(last_day(date) - date)::TINYINT AS days_to_month_end
