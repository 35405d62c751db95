WITH $features,
sides AS (
    SELECT COLUMNS('.*_lag_.*'), 1 AS in_fit FROM fit UNION ALL SELECT COLUMNS('.*_lag_.*'), 0 FROM future
),
shares AS (
    SELECT *,
           sum(in_fit) OVER up_to / nullif(sum(in_fit) OVER whole, 0)
               - sum(1 - in_fit) OVER up_to / nullif(sum(1 - in_fit) OVER whole, 0) AS gap
    FROM (UNPIVOT sides ON COLUMNS('.*_lag_.*') INTO NAME feature VALUE x)
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x)
),
names AS (
    SELECT prefix || '_lag_' || unnest([16, 21, 30, 60, 120]) AS feature
    FROM (SELECT unnest(['sales', 'promo', 'transactions']) AS prefix)
)
SELECT feature, avg(x::DOUBLE) FILTER (in_fit = 1) AS fit_mean, avg(x::DOUBLE) FILTER (in_fit = 0) AS future_mean,
       avg((x = 0)::INT) FILTER (in_fit = 1) AS fit_zero_share,
       avg((x = 0)::INT) FILTER (in_fit = 0) AS future_zero_share,
       max(abs(gap)) AS max_cdf_gap
FROM names LEFT JOIN shares USING (feature) GROUP BY feature
