-- filter_irrelevant_types: rows the Spark job of the same name returns, in DuckDB SQL.
WITH flat AS (
    SELECT place_id, status, result.name AS name, result.types AS types,
           result.geometry.location.lat AS lat, result.geometry.location.lng AS lng,
           result.vicinity AS vicinity, result.permanently_closed AS permanently_closed, fetched_at
    FROM detail_responses
), latest AS (
    SELECT * FROM flat
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY fetched_at DESC, status DESC NULLS LAST,
        name DESC NULLS LAST, types DESC NULLS LAST, lat DESC NULLS LAST, lng DESC NULLS LAST,
        vicinity DESC NULLS LAST, permanently_closed DESC NULLS LAST) = 1
), denied AS (SELECT list(type_name) AS t FROM denied_types)
SELECT place_id, types FROM latest, denied
WHERE status = 'OK' AND types IS NOT NULL AND len(list_intersect(list_filter(types, lambda x: x IS NOT NULL), denied.t)) = 0
