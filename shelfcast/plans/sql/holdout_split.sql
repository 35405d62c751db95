WITH $features
SELECT item_nbr, store_nbr, date, split_name, unit_sales, unit_sales_log1p,
       (CASE WHEN perishable THEN 1.25 ELSE 1 END)::DOUBLE AS weight
FROM (SELECT *, 'fit' AS split_name FROM fit UNION ALL SELECT *, 'validation' FROM validation)
