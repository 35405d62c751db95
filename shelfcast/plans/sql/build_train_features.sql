WITH $features
SELECT * FROM train
