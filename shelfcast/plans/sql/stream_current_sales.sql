WITH $winners
SELECT date, store_nbr, item_nbr, id, known AS unit_sales, onpromotion FROM winners
