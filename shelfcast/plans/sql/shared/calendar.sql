calendar AS (
    SELECT DATE '2016-01-01' + unnest(range(last_date - DATE '2016-01-01' + 1))::INT AS date, last_date FROM bounds
)
