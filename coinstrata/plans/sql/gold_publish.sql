-- uses: bronze=bronze_append_once, facts, dim_coin, dim_date
SELECT 'fact_prices' AS table_name, * FROM facts
UNION ALL BY NAME
SELECT 'dim_coin' AS table_name, * FROM dim_coin
UNION ALL BY NAME
SELECT 'dim_date' AS table_name, * FROM dim_date
