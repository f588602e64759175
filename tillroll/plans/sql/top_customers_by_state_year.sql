-- The ten customers with the greatest totals per state and UTC year.
-- DuckDB SQL over the tables as views of the same names.
WITH lookup AS (
    SELECT customer_id, max(right(address, 2)) AS state
    FROM shoppers
    GROUP BY customer_id
), yearly AS (
    SELECT customer_id, CAST(year(make_timestamp(epoch_s * 1000000)) AS INTEGER) AS year, CAST(sum(amount) AS BIGINT) AS sales
    FROM purchases
    GROUP BY ALL
), ranked AS (
    SELECT state, year, customer_id, sales,
           CAST(row_number() OVER (PARTITION BY state, year ORDER BY sales DESC, customer_id) AS INTEGER) AS position
    FROM yearly JOIN lookup USING (customer_id)
)
SELECT state, year, position, customer_id, sales FROM ranked WHERE position <= 10
