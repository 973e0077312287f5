-- uses: bronze=bronze_append_once
WITH marked AS (
    SELECT id, ingestion_date,
        ingestion_date NOT IN (SELECT ingestion_date FROM bronze_prices) AS is_new
    FROM bronze
), coin_days AS (
    SELECT DISTINCT * FROM marked
), tables (table_name, first_run, second_run, rows_after) AS (
    SELECT 'bronze', count(*) FILTER (is_new), 0, count(*) FROM marked
    UNION ALL SELECT 'silver', count(*) FILTER (is_new), 0, count(*) FROM coin_days
    UNION ALL SELECT 'fact_prices', count(*) FILTER (is_new), 0, count(*) FROM coin_days
    UNION ALL SELECT 'dim_coin', n, n, n FROM (SELECT count(DISTINCT id) AS n FROM marked)
    UNION ALL SELECT 'dim_date', n, n, n
        FROM (SELECT count(DISTINCT ingestion_date) AS n FROM marked)
)
SELECT *, CASE WHEN rows_written = 0 THEN 'UP_TO_DATE' ELSE 'WRITTEN' END AS status
FROM (
    SELECT 1 AS run_number, table_name, first_run AS rows_written, rows_after FROM tables
    UNION ALL
    SELECT 2, table_name, second_run, rows_after FROM tables)
