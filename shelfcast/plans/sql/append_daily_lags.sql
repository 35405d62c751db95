WITH $lag_table
SELECT * FROM lag_table WHERE date > (SELECT last_date - 3 FROM bounds)
