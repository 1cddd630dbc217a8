-- remove_common_words: rows the Spark job of the same name returns, in DuckDB SQL.
WITH words AS (
    SELECT unnest(string_split(company_name, ' ')) AS word FROM company_listing WHERE company_name IS NOT NULL
), counts AS (
    SELECT word, count(*) AS count FROM words GROUP BY word
), stops AS (
    SELECT list(lower(word)) AS s FROM (SELECT word FROM counts ORDER BY count DESC, word LIMIT 3)
)
SELECT company_id, company_name,
       CASE WHEN company_name IS NOT NULL THEN array_to_string(
           list_filter(string_split(company_name, ' '), lambda w: NOT list_contains(stops.s, lower(w))), ' ') END
       AS clean_name
FROM company_listing, stops
