-- One state per customer id: the greatest over its records.
-- DuckDB SQL over the tables as views of the same names.
WITH lookup AS (
    SELECT customer_id, max(right(address, 2)) AS state
    FROM shoppers
    GROUP BY customer_id
)
SELECT customer_id, state FROM lookup
