WITH $features,
described AS MATERIALIZED (
    SELECT item_nbr, store_nbr, date, split_name, unit_sales_log1p AS label,
           unnest([family, type, onpromotion::TEXT, perishable::TEXT, item_nbr::TEXT, store_nbr::TEXT]) AS value,
           unnest([1, 2, 3, 4, 5, 6]) AS category
    FROM (
        SELECT *, 'fit' AS split_name FROM fit
        UNION ALL SELECT *, 'validation' FROM validation
        UNION ALL SELECT *, 'future' FROM future
    )
),
learned AS (
    SELECT category, value, date, sum(label) AS total, count(*) AS n
    FROM described
    WHERE split_name = 'fit'
    GROUP BY ALL
),
pasts AS (
    SELECT asked.*, coalesce(sum(total), 0) AS total, coalesce(sum(n), 0) AS n
    FROM (SELECT DISTINCT category, value, date FROM described) asked
    LEFT JOIN learned l ON l.category = asked.category AND l.value = asked.value AND l.date < asked.date
    GROUP BY ALL
),
priors AS (
    SELECT asked.date, coalesce(sum(total) / sum(n), 0) AS prior
    FROM (SELECT DISTINCT date FROM described) asked
    LEFT JOIN learned l ON l.category = 5 AND l.date < asked.date
    GROUP BY ALL
),
levelled AS (
    SELECT item_nbr, store_nbr, d.date, split_name, prior, list((total + prior) / (n + 1) ORDER BY d.category) AS levels
    FROM described d
    JOIN priors ON priors.date = d.date
    JOIN pasts p ON p.category = d.category AND p.value IS NOT DISTINCT FROM d.value AND p.date = d.date
    GROUP BY ALL
)
SELECT * EXCLUDE levels, levels[1] AS family_level, levels[2] AS type_level, levels[3] AS onpromotion_level,
       levels[4] AS perishable_level, levels[5] AS item_nbr_level, levels[6] AS store_nbr_level
FROM levelled
