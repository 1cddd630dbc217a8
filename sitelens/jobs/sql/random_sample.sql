-- random_sample: rows the Spark job of the same name returns, in DuckDB SQL.
SELECT * FROM company_listing
ORDER BY md5('42:' || CAST(company_id AS VARCHAR)), company_id LIMIT 20
