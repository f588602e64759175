-- Each landed sale once: a line counts as often as in the file that holds it most often.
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
), landed AS (
    SELECT *, TRY_CAST(list_filter(string_split(source_file, '/')[:-2],
                                   lambda x: regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(x AS DATE) IS NOT NULL)[1] AS DATE) AS landing
    FROM valid_sales
), counted AS (
    SELECT value, source_file, count(*) AS copies, any_value(epoch_s) AS epoch_s,
           any_value(customer_id) AS customer_id, any_value(amount) AS amount
    FROM landed
    WHERE (landing - DATE '1970-01-01') - floor(epoch_s / 86400) <= 90
    GROUP BY value, source_file
), most AS (
    SELECT value, max(copies) AS copies, any_value(epoch_s) AS epoch_s, any_value(customer_id) AS customer_id, any_value(amount) AS amount
    FROM counted
    GROUP BY value
)
SELECT value, CAST(unnest(range(1, copies + 1)) AS INTEGER) AS copy, epoch_s, customer_id, amount FROM most
