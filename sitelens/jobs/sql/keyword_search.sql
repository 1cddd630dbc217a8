-- keyword_search: rows the Spark job of the same name returns, in DuckDB SQL.
WITH sampled AS (
    SELECT * FROM company_listing
    WHERE country IS NOT NULL AND country NOT IN ('Undefined', 'null') AND length(country) = 3 AND country = 'USA' AND company_name IS NOT NULL AND sector = 'Materials'
    ORDER BY md5('42:' || CAST(company_id AS VARCHAR)), company_id
    LIMIT 20
), kw AS (
    SELECT DISTINCT '"' || regexp_replace(regexp_replace(lower(company_name), '^[\t\n\x{0b}\f\r\p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[^\p{L}\p{N}_., -]', '', 'g') || '"' AS keyword FROM sampled
), scan_split AS (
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
), centres AS (
    SELECT line_no, city, state, lat, lon FROM parsed WHERE valid AND state = 'New Calder'
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY line_no) = 1
), cities20 AS (
    SELECT * FROM centres ORDER BY line_no LIMIT 20
), grid AS (
    SELECT k.keyword, c.line_no, c.lat, c.lon FROM kw k, cities20 c
), near AS (
    SELECT g.keyword, g.line_no, p.place_id, p.name, p.prominence,
           list_distinct(regexp_extract_all(lower(regexp_replace(g.keyword, '[\x{80}-\x{ff}]', '', 'g')), '[\p{L}\p{N}_]+')) AS kt, list_distinct(regexp_extract_all(lower(regexp_replace(p.name, '[\x{80}-\x{ff}]', '', 'g')), '[\p{L}\p{N}_]+')) AS pt
    FROM grid g, places p
    WHERE 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((radians(p.lat) - radians(g.lat)) / 2), 2) + cos(radians(g.lat)) * cos(radians(p.lat)) * pow(sin((radians(p.lon) - radians(g.lon)) / 2), 2)))) <= 50000
), cand AS (
    SELECT keyword, line_no, place_id, name, prominence, CAST(len(list_intersect(kt, pt)) AS INTEGER) AS shared
    FROM near WHERE len(list_intersect(kt, pt)) > 0
), ranked AS (
    SELECT keyword, line_no, CAST(row_number() OVER (PARTITION BY keyword, line_no
               ORDER BY shared DESC, prominence DESC NULLS LAST, place_id) AS INTEGER) AS hit_rank,
           place_id, name, shared
    FROM cand
)
SELECT keyword, line_no, hit_rank, place_id, name, shared FROM ranked
