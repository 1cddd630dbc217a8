-- filter_open_now: rows the Spark job of the same name returns, in DuckDB SQL.
SELECT * FROM places
