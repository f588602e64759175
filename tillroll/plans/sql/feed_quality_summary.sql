-- Lines and malformed lines per landed file of both feeds.
-- DuckDB SQL over the tables as views of the same names.
WITH sale_fields AS (
    SELECT source_file, line_no, value, string_split(value, '#') AS f
    FROM purchase_feed
), sale_checked AS (
    SELECT source_file, line_no, value,
           f[1] AS epoch_txt,
           f[2] AS customer_id,
           CASE WHEN len(f) >= 3 THEN array_to_string(f[3:], '#') END AS amount_txt,
           CASE
               WHEN value IS NULL OR len(f) < 3 THEN 'fields'
               WHEN NOT coalesce(regexp_full_match(f[1], '[+-]?[0-9]+')
                                 AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL, false) THEN 'epoch'
               WHEN NOT coalesce(regexp_full_match(array_to_string(f[3:], '#'), '[+-]?[0-9]+')
                                 AND TRY_CAST(array_to_string(f[3:], '#') AS INTEGER) IS NOT NULL, false) THEN 'amount'
           END AS reason
    FROM sale_fields
), valid_sales AS (
    SELECT source_file, line_no, value,
           TRY_CAST(epoch_txt AS BIGINT) AS epoch_s,
           customer_id,
           TRY_CAST(amount_txt AS INTEGER) AS amount
    FROM sale_checked
    WHERE reason IS NULL
), customer_fields AS (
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
SELECT 'customer' AS feed, source_file, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(reason) AS BIGINT) AS bad_lines
FROM customer_checked GROUP BY source_file
UNION ALL
SELECT 'sale' AS feed, source_file, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(reason) AS BIGINT) AS bad_lines
FROM sale_checked GROUP BY source_file
