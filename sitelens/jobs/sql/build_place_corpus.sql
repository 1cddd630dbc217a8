-- build_place_corpus: rows the Spark job of the same name returns, in DuckDB SQL.
WITH one AS (
    SELECT * FROM search_responses
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at) = 1
), ranked AS (
    SELECT request_id, fetched_at, results, generate_subscripts(results, 1) AS hit_rank FROM one WHERE status = 'OK'
), hits AS (
    SELECT request_id, fetched_at, hit_rank, struct_extract(results[hit_rank], 'place_id') AS place_id,
           struct_extract(results[hit_rank], 'name') AS name
    FROM ranked
), named AS (
    SELECT place_id, arg_max(name, (fetched_at, request_id, -hit_rank)) AS name, 21.0::DOUBLE - avg(hit_rank) AS prominence
    FROM hits WHERE place_id IS NOT NULL AND name IS NOT NULL GROUP BY place_id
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
SELECT place_id, coalesce(named.name, latest.name) AS name, lat, lng AS lon, prominence, NULL::BOOLEAN AS open_now
FROM latest LEFT JOIN named USING (place_id)
WHERE status = 'OK' AND lat IS NOT NULL AND lng IS NOT NULL AND coalesce(named.name, latest.name) IS NOT NULL
