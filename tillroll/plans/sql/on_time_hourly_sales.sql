-- Hourly state totals of sales received at most 48 hours after the hour ends.
-- DuckDB SQL over the tables as views of the same names.
WITH lookup AS (
    SELECT customer_id, max(right(address, 2)) AS state
    FROM shoppers
    GROUP BY customer_id
), sales AS (
    SELECT customer_id, amount, make_timestamp(epoch_s * 1000000) AS ts
    FROM purchases
    WHERE epoch_us(received_at)
          <= (epoch_s - ((epoch_s % 3600) + 3600) % 3600 + 3600 + 172800) * 1000000
), hourly AS (
    SELECT l.state,
           CAST(year(s.ts) AS INTEGER) AS year,
           CAST(month(s.ts) AS INTEGER) AS month,
           CAST(day(s.ts) AS INTEGER) AS day,
           CAST(hour(s.ts) AS INTEGER) AS hour,
           s.amount
    FROM sales s JOIN lookup l USING (customer_id)
)
SELECT state, year, month, day, hour, CAST(sum(amount) AS BIGINT) AS sales
FROM hourly
GROUP BY state, year, month, day, hour
