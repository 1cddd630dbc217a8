-- details_lookup: rows the Spark job of the same name returns, in DuckDB SQL.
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
), flat AS (
    SELECT place_id, status, result.name AS name, result.types AS types,
           result.geometry.location.lat AS lat, result.geometry.location.lng AS lng,
           result.vicinity AS vicinity, result.permanently_closed AS permanently_closed, fetched_at
    FROM detail_responses
), latest AS (
    SELECT * FROM flat
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY fetched_at DESC, status DESC NULLS LAST,
        name DESC NULLS LAST, types DESC NULLS LAST, lat DESC NULLS LAST, lng DESC NULLS LAST,
        vicinity DESC NULLS LAST, permanently_closed DESC NULLS LAST) = 1
)
SELECT h.request_id, h.hit_rank, h.place_id, h.name AS hit_name, d.name AS detail_name, d.status AS detail_status,
       d.types, d.lat, d.lng
FROM ok_hits h JOIN latest d ON h.place_id = d.place_id
WHERE h.place_id IS NOT NULL AND h.name IS NOT NULL
