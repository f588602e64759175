-- Customer ids whose records disagree on the state.
-- DuckDB SQL over the tables as views of the same names.
SELECT customer_id,
       list_sort(list(DISTINCT right(address, 2))) AS states,
       CAST(count(DISTINCT right(address, 2)) AS BIGINT) AS state_count,
       max(right(address, 2)) AS chosen_state
FROM shoppers
GROUP BY customer_id
HAVING count(DISTINCT right(address, 2)) >= 2
