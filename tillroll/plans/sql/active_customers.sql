-- Distinct customer ids with at least one sale.
-- DuckDB SQL over the tables as views of the same names.
SELECT DISTINCT customer_id FROM purchases
