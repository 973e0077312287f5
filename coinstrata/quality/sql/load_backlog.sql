SELECT layer, ingestion_date, waiting_records, count(load_id) AS attempts,
    max(started_at) AS last_started_at,
    last(status ORDER BY started_at, load_id) AS last_status,
    last(error_text ORDER BY started_at, load_id) AS last_error
FROM (
    SELECT unnest(['silver', 'gold']) AS layer, ingestion_date, count(*) AS waiting_records
    FROM bronze_prices
    GROUP BY ingestion_date)
LEFT JOIN layer_loads USING (layer, ingestion_date)
GROUP BY layer, ingestion_date, waiting_records
HAVING count(*) FILTER (status = 'Succeeded') = 0
