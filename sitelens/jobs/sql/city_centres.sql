-- city_centres: rows the Spark job of the same name returns, in DuckDB SQL.
WITH scan_split AS (
    SELECT line_no, line, string_split(regexp_replace(line, '^[\t\n\x{0b}\f\r\p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), ';') AS f
    FROM city_lines WHERE line_no <> 0
), scan_text AS (
    SELECT line_no, line, len(f) AS n_fields, f[1] AS city, f[3] AS state,
           CASE WHEN strpos(f[6], ',') > 0 THEN regexp_replace(substr(f[6], 1, strpos(f[6], ',') - 1), '^[\t\n\x{0b}\f\r\p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS lat_t,
           CASE WHEN strpos(f[6], ',') > 0 THEN regexp_replace(substr(f[6], strpos(f[6], ',') + 1), '^[\t\n\x{0b}\f\r\p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS lon_t
    FROM scan_split
), scan AS (
    SELECT line_no, line, n_fields, city, state,
           CASE WHEN regexp_full_match(lat_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(lat_t AS DOUBLE) END AS lat,
           CASE WHEN regexp_full_match(lon_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(lon_t AS DOUBLE) END AS lon
    FROM scan_text
), parsed AS (
    SELECT *, (n_fields >= 6 AND lat IS NOT NULL AND lon IS NOT NULL) AS valid FROM scan
)
SELECT line_no, city, state, lat, lon FROM parsed WHERE valid
QUALIFY row_number() OVER (PARTITION BY city ORDER BY line_no) = 1
