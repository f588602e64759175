-- Sales per UTC year, the buyer's state at the time of sale and their latest state.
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
), sale_fields AS (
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
), bounds AS (
    SELECT customer_id, min(export_date) AS first_date, max(export_date) AS last_date
    FROM export_states
    GROUP BY customer_id
), dated AS (
    SELECT s.customer_id, s.amount, CAST(make_timestamp(s.epoch_s * 1000000) AS DATE) AS sold, b.first_date, b.last_date
    FROM valid_sales s JOIN bounds b USING (customer_id)
    WHERE epoch_s BETWEEN -62135596800 AND 253402300799
), placed AS (
    SELECT d.*, coalesce((SELECT max(e.export_date) FROM export_states e
                          WHERE e.customer_id = d.customer_id AND e.export_date <= d.sold), d.first_date) AS then_date
    FROM dated d
)
SELECT CAST(year(p.sold) AS INTEGER) AS year, t.state AS state_then, n.state AS state_now,
       count(DISTINCT p.customer_id) AS customers, count(*) AS sale_lines, CAST(sum(p.amount) AS BIGINT) AS sales
FROM placed p
JOIN export_states t ON t.customer_id = p.customer_id AND t.export_date = p.then_date
JOIN export_states n ON n.customer_id = p.customer_id AND n.export_date = p.last_date
GROUP BY ALL
