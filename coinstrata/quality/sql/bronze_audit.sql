SELECT ingestion_date, count(*) AS total_records FROM bronze_prices GROUP BY ALL ORDER BY 1 DESC
