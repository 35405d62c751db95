entries AS (
    SELECT date, locale, locale_name, type,
           type IN ('Holiday', 'Additional', 'Bridge', 'Transfer') AS day_off
    FROM holiday_events WHERE transferred IS NOT TRUE
),
placed_days AS (
    SELECT store_nbr, city, state, unnest((SELECT list(date) FROM calendar)) AS date
    FROM (
        SELECT store_nbr FROM stores UNION SELECT store_nbr FROM daily_sales UNION SELECT store_nbr
        FROM forecast_requests
    )
    LEFT JOIN stores USING (store_nbr)
),
store_holidays AS (
    SELECT d.store_nbr, d.date,
           sign(count(*) FILTER (locale = 'National' AND day_off))::TINYINT AS holiday_national,
           sign(count(*) FILTER (locale = 'National' AND type = 'Event'))::TINYINT AS event_national,
           sign(count(*) FILTER (locale = 'National' AND type = 'Work Day'))::TINYINT AS workday_national,
           sign(count(*) FILTER (locale = 'Regional' AND day_off))::TINYINT AS holiday_regional,
           sign(count(*) FILTER (locale = 'Regional' AND type = 'Event'))::TINYINT AS event_regional,
           sign(count(*) FILTER (locale = 'Regional' AND type = 'Work Day'))::TINYINT AS workday_regional,
           sign(count(*) FILTER (locale = 'Local' AND day_off))::TINYINT AS holiday_local,
           sign(count(*) FILTER (locale = 'Local' AND type = 'Event'))::TINYINT AS event_local,
           sign(count(*) FILTER (locale = 'Local' AND type = 'Work Day'))::TINYINT AS workday_local,
           sign(count(*) FILTER (day_off))::TINYINT AS is_holiday
    FROM placed_days d
    LEFT JOIN entries e ON e.date = d.date AND CASE locale
        WHEN 'National' THEN true WHEN 'Regional' THEN locale_name = state WHEN 'Local' THEN locale_name = city END
    GROUP BY d.store_nbr, d.date
)
