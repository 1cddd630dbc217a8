-- unquote_keywords: rows the Spark job of the same name returns, in DuckDB SQL.
SELECT keyword, replace(keyword, '"', '') AS companyName
FROM (SELECT DISTINCT keyword FROM search_responses)
