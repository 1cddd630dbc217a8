-- keyword_collisions: rows the Spark job of the same name returns, in DuckDB SQL.
SELECT keyword, count(DISTINCT company_name) AS names, count(*) AS rows
FROM (SELECT company_name, '"' || regexp_replace(regexp_replace(lower(company_name), '^[\t\n\x{0b}\f\r\p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[^\p{L}\p{N}_., -]', '', 'g') || '"' AS keyword FROM company_listing WHERE company_name IS NOT NULL)
GROUP BY keyword HAVING count(DISTINCT company_name) >= 2
