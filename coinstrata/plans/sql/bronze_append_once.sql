SELECT * FROM bronze_prices
UNION ALL BY NAME
SELECT * FROM incoming_prices WHERE ingestion_date NOT IN (SELECT ingestion_date FROM bronze_prices)
