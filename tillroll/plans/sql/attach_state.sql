-- Every sale with its customer's greatest state.
-- DuckDB SQL over the tables as views of the same names.
WITH lookup AS (
    SELECT customer_id, max(right(address, 2)) AS state
    FROM shoppers
    GROUP BY customer_id
)
SELECT p.epoch_s, p.customer_id, p.amount, l.state
FROM purchases p JOIN lookup l USING (customer_id)
