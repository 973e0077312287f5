SELECT ingestion_date, column_name, count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count, count(*) FILTER (value = 0) AS zero_count,
    count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value
FROM (SELECT * EXCLUDE (id, symbol, name, last_updated, ingestion_ts, source) FROM bronze_prices)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (ingestion_date))))
GROUP BY ALL
