-- Customer records of customers who bought.
-- DuckDB SQL over the tables as views of the same names.
SELECT customer_id, right(address, 2) AS state
FROM shoppers s
WHERE EXISTS (SELECT 1 FROM purchases p WHERE p.customer_id = s.customer_id)
