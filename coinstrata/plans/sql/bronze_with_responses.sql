-- uses: bronze_ingest
-- Bronze after the landed responses were ingested.
SELECT * FROM bronze_prices
UNION ALL BY NAME
SELECT * FROM bronze_ingest
