-- uses: snapshots
SELECT repeats.*, ingestion_ts AS kept_ingestion_ts, current_price AS kept_price
FROM (
    SELECT id, ingestion_date, count(*) AS row_count, count(DISTINCT ingestion_ts) AS load_count,
        min(current_price) AS min_price, max(current_price) AS max_price
    FROM bronze_prices
    GROUP BY ALL
    HAVING count(*) > 1) repeats
JOIN snapshots USING (id, ingestion_date)
