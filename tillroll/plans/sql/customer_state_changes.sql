-- Customers whose state differs from that in the latest earlier export that has them.
-- DuckDB SQL over the tables as views of the same names.
WITH customer_fields AS (
    SELECT export_date, value, string_split(value, '#') AS f
    FROM shopper_exports
), customer_checked AS (
    SELECT export_date, value,
           f[1] AS customer_id,
           f[3] AS address,
           right(f[3], 2) AS state,
           CASE
               WHEN value IS NULL OR len(f) < 3 THEN 'fields'
               WHEN length(f[3]) < 2 THEN 'address'
           END AS reason
    FROM customer_fields
), valid_customers AS (
    SELECT export_date, customer_id, state
    FROM customer_checked
    WHERE reason IS NULL
), export_states AS (
    SELECT export_date, customer_id, max(state) AS state
    FROM valid_customers
    GROUP BY export_date, customer_id
)
SELECT later.export_date, later.customer_id, earlier.export_date AS previous_date,
       earlier.state AS old_state, later.state AS new_state
FROM export_states later JOIN export_states earlier USING (customer_id)
WHERE earlier.export_date = (
        SELECT max(e.export_date) FROM export_states e
        WHERE e.customer_id = later.customer_id AND e.export_date < later.export_date)
  AND earlier.state <> later.state
