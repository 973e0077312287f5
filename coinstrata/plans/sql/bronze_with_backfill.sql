-- uses: bronze_append_once
-- Bronze after the delivery filled its gaps.
SELECT * FROM bronze_append_once
WHERE ingestion_date <= (SELECT max(ingestion_date) FROM bronze_prices)
