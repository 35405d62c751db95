WITH $timeline,
$store_holidays
SELECT * FROM store_holidays WHERE store_nbr IN (SELECT store_nbr FROM stores)
