-- scan_detail_responses: rows the Spark job of the same name returns, in DuckDB SQL.
WITH flat AS (
    SELECT place_id, status, result.name AS name, result.types AS types,
           result.geometry.location.lat AS lat, result.geometry.location.lng AS lng,
           result.vicinity AS vicinity, result.permanently_closed AS permanently_closed, fetched_at
    FROM detail_responses
)
SELECT * FROM flat
