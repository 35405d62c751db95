WITH $timeline,
$filled_traffic,
missing AS (
    SELECT store_nbr, date, date - (row_number() OVER (PARTITION BY store_nbr ORDER BY date))::INT AS gap
    FROM filled_traffic WHERE fill_kind <> 'observed'
)
SELECT store_nbr, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS n_days,
       CASE WHEN count(*) = (SELECT count(*) FROM calendar) THEN 'whole'
            WHEN min(date) = DATE '2016-01-01' THEN 'leading'
            WHEN max(date) = (SELECT last_date FROM bounds) THEN 'trailing'
            ELSE 'inner' END AS gap_kind
FROM missing GROUP BY store_nbr, gap
