-- Every sale with its UTC calendar parts.
-- DuckDB SQL over the tables as views of the same names.
WITH sales AS (
    SELECT epoch_s, customer_id, amount, make_timestamp(epoch_s * 1000000) AS ts
    FROM purchases
)
SELECT epoch_s, customer_id, amount, CAST(year(ts) AS INTEGER) AS year,
           CAST(month(ts) AS INTEGER) AS month,
           CAST(day(ts) AS INTEGER) AS day,
           CAST(hour(ts) AS INTEGER) AS hour
FROM sales
