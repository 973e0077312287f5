-- Every loaded date with the one before it.
SELECT ingestion_date, lag(ingestion_date) OVER (ORDER BY ingestion_date) AS previous_date
FROM (SELECT DISTINCT ingestion_date FROM bronze_prices)
