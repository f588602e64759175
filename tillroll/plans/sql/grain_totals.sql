-- Rows and total sales per grain of the rollup.
-- DuckDB SQL over the tables as views of the same names.
WITH lookup AS (
    SELECT customer_id, max(right(address, 2)) AS state
    FROM shoppers
    GROUP BY customer_id
), sales AS (
    SELECT epoch_s, customer_id, amount, make_timestamp(epoch_s * 1000000) AS ts
    FROM purchases
), hourly AS (
    SELECT l.state,
           CAST(year(s.ts) AS INTEGER) AS year,
           CAST(month(s.ts) AS INTEGER) AS month,
           CAST(day(s.ts) AS INTEGER) AS day,
           CAST(hour(s.ts) AS INTEGER) AS hour,
           s.amount
    FROM sales s JOIN lookup l USING (customer_id)
), rollup AS (
SELECT CASE GROUPING(year, month, day, hour)
           WHEN 0 THEN 'hour' WHEN 1 THEN 'day' WHEN 3 THEN 'month'
           WHEN 7 THEN 'year' ELSE 'state' END AS grain,
       state, year, month, day, hour,
       CAST(sum(amount) AS BIGINT) AS sales
FROM hourly
GROUP BY GROUPING SETS ((state, year, month, day, hour), (state, year, month, day),
                        (state, year, month), (state, year), (state))
)
SELECT grain, CAST(count(*) AS BIGINT) AS groups, CAST(sum(sales) AS BIGINT) AS total
FROM rollup
GROUP BY grain
