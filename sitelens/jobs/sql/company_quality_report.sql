-- company_quality_report: rows the Spark job of the same name returns, in DuckDB SQL.
SELECT 'company_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE company_name IS NULL) AS nulls,
       count(*) FILTER (WHERE company_name IN ('Undefined', 'null')) AS placeholders,
       count(*) FILTER (WHERE company_name IS NOT NULL AND regexp_replace(company_name, '^[\t\n\x{0b}\f\r\p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '') AS blanks, CAST(0 AS BIGINT) AS bad_country
FROM company_listing
UNION ALL
SELECT 'country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE country IS NULL) AS nulls,
       count(*) FILTER (WHERE country IN ('Undefined', 'null')) AS placeholders,
       count(*) FILTER (WHERE country IS NOT NULL AND regexp_replace(country, '^[\t\n\x{0b}\f\r\p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '') AS blanks, count(*) FILTER (WHERE country IS NOT NULL AND country NOT IN ('Undefined', 'null') AND length(country) <> 3) AS bad_country
FROM company_listing
UNION ALL
SELECT 'sector' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sector IS NULL) AS nulls,
       count(*) FILTER (WHERE sector IN ('Undefined', 'null')) AS placeholders,
       count(*) FILTER (WHERE sector IS NOT NULL AND regexp_replace(sector, '^[\t\n\x{0b}\f\r\p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '') AS blanks, CAST(0 AS BIGINT) AS bad_country
FROM company_listing
UNION ALL
SELECT 'industry' AS column_name, count(*) AS rows, count(*) FILTER (WHERE industry IS NULL) AS nulls,
       count(*) FILTER (WHERE industry IN ('Undefined', 'null')) AS placeholders,
       count(*) FILTER (WHERE industry IS NOT NULL AND regexp_replace(industry, '^[\t\n\x{0b}\f\r\p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '') AS blanks, CAST(0 AS BIGINT) AS bad_country
FROM company_listing
UNION ALL
SELECT 'sub_industry' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sub_industry IS NULL) AS nulls,
       count(*) FILTER (WHERE sub_industry IN ('Undefined', 'null')) AS placeholders,
       count(*) FILTER (WHERE sub_industry IS NOT NULL AND regexp_replace(sub_industry, '^[\t\n\x{0b}\f\r\p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '') AS blanks, CAST(0 AS BIGINT) AS bad_country
FROM company_listing
UNION ALL
SELECT 'ticker' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ticker IS NULL) AS nulls,
       count(*) FILTER (WHERE ticker IN ('Undefined', 'null')) AS placeholders,
       count(*) FILTER (WHERE ticker IS NOT NULL AND regexp_replace(ticker, '^[\t\n\x{0b}\f\r\p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = '') AS blanks, CAST(0 AS BIGINT) AS bad_country
FROM company_listing
