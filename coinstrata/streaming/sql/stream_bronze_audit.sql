SELECT ingestion_date, count(*) AS total_records, count(DISTINCT id) AS coins,
    count(*) - count(DISTINCT id) AS surplus_records, max(ingestion_ts) AS last_ingestion_ts
FROM bronze_prices
GROUP BY ingestion_date
