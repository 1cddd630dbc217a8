-- place_detail_changes: rows the Spark job of the same name returns, in DuckDB SQL.
WITH flat AS (
    SELECT place_id, status, result.name AS name, result.types AS types,
           result.geometry.location.lat AS lat, result.geometry.location.lng AS lng,
           result.vicinity AS vicinity, result.permanently_closed AS permanently_closed, fetched_at
    FROM detail_responses
), d AS (SELECT DISTINCT * FROM flat), w AS (
    SELECT place_id, fetched_at, status, name, types, lat, lng, vicinity, permanently_closed,
           lag(status) OVER p AS p_status, lag(name) OVER p AS p_name, lag(types) OVER p AS p_types,
           lag(lat) OVER p AS p_lat, lag(lng) OVER p AS p_lng, lag(vicinity) OVER p AS p_vicinity,
           lag(permanently_closed) OVER p AS p_closed, row_number() OVER p AS n
    FROM d
    WINDOW p AS (PARTITION BY place_id ORDER BY fetched_at, status NULLS FIRST, name NULLS FIRST,
                 types NULLS FIRST, lat NULLS FIRST, lng NULLS FIRST, vicinity NULLS FIRST,
                 permanently_closed NULLS FIRST)
), c AS (
    SELECT place_id, fetched_at, list_sort(list_filter([
        CASE WHEN status IS DISTINCT FROM p_status THEN 'status' END,
        CASE WHEN name IS DISTINCT FROM p_name THEN 'name' END,
        CASE WHEN types IS DISTINCT FROM p_types THEN 'types' END,
        CASE WHEN lat IS DISTINCT FROM p_lat THEN 'lat' END,
        CASE WHEN lng IS DISTINCT FROM p_lng THEN 'lng' END,
        CASE WHEN vicinity IS DISTINCT FROM p_vicinity THEN 'vicinity' END,
        CASE WHEN permanently_closed IS DISTINCT FROM p_closed THEN 'permanently_closed' END], lambda x: x IS NOT NULL)) AS changed
    FROM w WHERE n > 1
)
SELECT place_id, fetched_at, changed FROM c WHERE len(changed) > 0
