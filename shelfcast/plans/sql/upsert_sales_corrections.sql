WITH $corrected_sales
SELECT * FROM corrected_sales
