-- stream_status_by_hour: rows the Spark job of the same name returns, in DuckDB SQL.
WITH one AS (
    SELECT * FROM search_responses
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at) = 1
)
SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start, status, count(*) AS requests
FROM one GROUP BY ALL
