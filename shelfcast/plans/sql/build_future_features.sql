WITH $features
SELECT * FROM future
