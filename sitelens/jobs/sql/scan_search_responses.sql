-- scan_search_responses: rows the Spark job of the same name returns, in DuckDB SQL.
WITH sub AS (
    SELECT request_id, keyword, line_no, status, results, generate_subscripts(results, 1) AS hit_rank
    FROM search_responses
)
SELECT request_id, keyword, line_no, status, CAST(hit_rank AS INTEGER) AS hit_rank,
       struct_extract(results[hit_rank], 'place_id') AS place_id, struct_extract(results[hit_rank], 'name') AS name
FROM sub
