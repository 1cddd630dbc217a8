-- ingest_search_responses: rows the Spark job of the same name returns, in DuckDB SQL.
WITH one AS (
    SELECT * FROM search_responses
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at) = 1
), ok_sub AS (
    SELECT request_id, keyword, line_no, radius_m, open_now, fetched_at, results,
           generate_subscripts(results, 1) AS hit_rank
    FROM one WHERE status = 'OK'
), ok_hits AS (
    SELECT request_id, keyword, line_no, radius_m, open_now, fetched_at, CAST(hit_rank AS INTEGER) AS hit_rank,
           struct_extract(results[hit_rank], 'place_id') AS place_id,
           struct_extract(results[hit_rank], 'name') AS name
    FROM ok_sub
)
SELECT * FROM ok_hits WHERE place_id IS NOT NULL AND name IS NOT NULL
