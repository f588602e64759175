-- Every sale keyed by customer and UTC year, not summed.
-- DuckDB SQL over the tables as views of the same names.
WITH sales AS (
    SELECT epoch_s, customer_id, amount, make_timestamp(epoch_s * 1000000) AS ts
    FROM purchases
)
SELECT customer_id, CAST(year(ts) AS INTEGER) AS year, amount
FROM sales
