-- Malformed raw customer lines with the failing check.
-- DuckDB SQL over the tables as views of the same names.
WITH customer_fields AS (
    SELECT source_file, line_no, value, string_split(value, '#') AS f
    FROM shopper_feed
), customer_checked AS (
    SELECT source_file, line_no, value,
           f[1] AS customer_id,
           f[3] AS address,
           right(f[3], 2) AS state,
           CASE
               WHEN value IS NULL OR len(f) < 3 THEN 'fields'
               WHEN length(f[3]) < 2 THEN 'address'
           END AS reason
    FROM customer_fields
), valid_customers AS (
    SELECT source_file, line_no, customer_id, address, state
    FROM customer_checked
    WHERE reason IS NULL
)
SELECT source_file, line_no, value, reason FROM customer_checked WHERE reason IS NOT NULL
