-- filter_country_code: rows the Spark job of the same name returns, in DuckDB SQL.
SELECT * FROM company_listing WHERE country IS NOT NULL AND country NOT IN ('Undefined', 'null') AND length(country) = 3
