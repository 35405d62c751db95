WITH $winners,
promoted AS (SELECT * FROM sold WHERE onpromotion),
starts AS (
    SELECT item_nbr, store_nbr, date AS spell_start FROM promoted p
    WHERE NOT EXISTS (
        SELECT 1 FROM promoted e
        WHERE e.item_nbr = p.item_nbr AND e.store_nbr = p.store_nbr AND p.date - e.date BETWEEN 1 AND 3
    )
)
SELECT p.item_nbr, p.store_nbr, spell_start, max(date) AS spell_end, count(*) AS promo_days, sum(units) AS promo_units
FROM promoted p ASOF JOIN starts s ON s.item_nbr = p.item_nbr AND s.store_nbr = p.store_nbr AND date >= spell_start
GROUP BY p.item_nbr, p.store_nbr, spell_start
