-- top_words: rows the Spark job of the same name returns, in DuckDB SQL.
WITH words AS (
    SELECT unnest(string_split(company_name, ' ')) AS word FROM company_listing WHERE company_name IS NOT NULL
), counts AS (
    SELECT word, count(*) AS count FROM words GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 3
