-- repeated_deliveries: rows the Spark job of the same name returns, in DuckDB SQL.
SELECT request_id, count(*) AS copies, count(DISTINCT s) = 1 AS identical
FROM (SELECT request_id, search_responses AS s FROM search_responses)
GROUP BY request_id HAVING count(*) >= 2
