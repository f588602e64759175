-- Per state and UTC day of sale: sales, late sales (received more than 48 hours after their hour ends), their amount, and the longest delay.
-- DuckDB SQL over the tables as views of the same names.
WITH lookup AS (
    SELECT customer_id, max(right(address, 2)) AS state
    FROM shoppers
    GROUP BY customer_id
), sales AS (
    SELECT customer_id, amount, make_timestamp(epoch_s * 1000000) AS ts,
           epoch_s - ((epoch_s % 3600) + 3600) % 3600 + 3600 AS hour_end,
           received_at
    FROM purchases
), flagged AS (
    SELECT l.state, s.ts, s.amount,
           epoch_us(s.received_at) > (s.hour_end + 172800) * 1000000 AS late,
           CAST(floor(epoch_us(s.received_at) / 1000000) AS BIGINT) - s.hour_end AS delay
    FROM sales s JOIN lookup l USING (customer_id)
)
SELECT state,
       CAST(year(ts) AS INTEGER) AS year,
       CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day,
       CAST(count(*) AS BIGINT) AS sales,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_sales,
       CAST(coalesce(sum(amount) FILTER (WHERE late), 0) AS BIGINT) AS late_amount,
       CAST(max(delay) AS BIGINT) AS max_delay_s
FROM flagged
GROUP BY state, year(ts), month(ts), day(ts)
