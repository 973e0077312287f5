-- uses: response_records
SELECT * EXCLUDE (response_id)
FROM response_records
WHERE ingestion_date NOT IN (SELECT ingestion_date FROM bronze_prices)
QUALIFY ingestion_ts = min(ingestion_ts) OVER (PARTITION BY ingestion_date)
