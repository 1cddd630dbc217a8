-- dedup_companies: rows the Spark job of the same name returns, in DuckDB SQL.
SELECT * FROM company_listing
QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY company_id) = 1
