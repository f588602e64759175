-- Customers with no sale, with their chosen state.
-- DuckDB SQL over the tables as views of the same names.
WITH lookup AS (
    SELECT customer_id, max(right(address, 2)) AS state
    FROM shoppers
    GROUP BY customer_id
)
SELECT customer_id, state
FROM lookup l
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.customer_id = l.customer_id)
