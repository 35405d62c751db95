WITH $delivered_lines
SELECT file_id, line_no, date, store_nbr, item_nbr, unit_sales, onpromotion, fault FROM delivered_lines
WHERE kind = 'sales'
