-- Monthly sales per state, their running total and the same month a year earlier.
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
), monthly AS (
    SELECT state, year, month, CAST(sum(amount) AS BIGINT) AS sales
    FROM hourly
    GROUP BY state, year, month
)
SELECT m.state, m.year, m.month, m.sales,
       (SELECT CAST(sum(e.sales) AS BIGINT) FROM monthly e
        WHERE e.state = m.state AND (e.year, e.month) <= (m.year, m.month)) AS running_sales,
       b.sales AS year_before_sales
FROM monthly m LEFT JOIN monthly b ON b.state = m.state AND b.year = m.year - 1 AND b.month = m.month
