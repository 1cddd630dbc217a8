-- response_status_summary: rows the Spark job of the same name returns, in DuckDB SQL.
WITH one AS (
    SELECT * FROM search_responses
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at) = 1
)
SELECT CAST(fetched_at AS DATE) AS day, status, count(*) AS requests,
       CAST(sum(coalesce(len(results), 0)) AS BIGINT) AS hits
FROM one GROUP BY ALL
