-- remove_keyword: rows the Spark job of the same name returns, in DuckDB SQL.
SELECT company_id, regexp_replace(replace(company_name, 'Inc', ''), '^[\t\n\x{0b}\f\r\p{Z}\x{1c}-\x{1f}\x{85}]+|[\t\n\x{0b}\f\r\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS cleaned FROM company_listing
