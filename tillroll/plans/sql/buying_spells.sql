-- Spells of buying per customer, ended by 30 days without a sale.
-- DuckDB SQL over the tables as views of the same names.
WITH ordered AS (
    SELECT customer_id, epoch_s, amount,
           epoch_s - lag(epoch_s) OVER (PARTITION BY customer_id ORDER BY epoch_s) AS gap
    FROM purchases
), numbered AS (
    SELECT customer_id, epoch_s, amount,
           sum(CASE WHEN gap >= 2592000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY customer_id ORDER BY epoch_s RANGE UNBOUNDED PRECEDING) AS spell
    FROM ordered
)
SELECT customer_id, min(epoch_s) AS first_epoch_s, max(epoch_s) AS last_epoch_s,
       count(*) AS sale_lines, CAST(sum(amount) AS BIGINT) AS sales
FROM numbered
GROUP BY customer_id, spell
