-- Customer records whose state is not two upper-case letters.
-- DuckDB SQL over the tables as views of the same names.
SELECT customer_id, address, right(address, 2) AS state
FROM shoppers
WHERE NOT regexp_full_match(right(address, 2), '[A-Z]{2}')
