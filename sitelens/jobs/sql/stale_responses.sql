-- stale_responses: rows the Spark job of the same name returns, in DuckDB SQL.
WITH one AS (
    SELECT * FROM search_responses
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at) = 1
), w AS (
    SELECT request_id, keyword, line_no, fetched_at,
           max(fetched_at) OVER (PARTITION BY keyword, line_no ORDER BY request_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM one
)
SELECT request_id, keyword, line_no, fetched_at, epoch_us(newest_before) - epoch_us(fetched_at) AS lateness_us
FROM w WHERE newest_before > fetched_at
