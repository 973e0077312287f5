SELECT id AS coin_id, ingestion_date, min(ingestion_ts) AS first_hit_ts,
    first(current_price ORDER BY ingestion_ts) AS hit_price,
    first(ath ORDER BY ingestion_ts) AS hit_ath, count(DISTINCT ingestion_ts) AS hits
FROM bronze_prices
WHERE ath > 0 AND current_price >= ath
GROUP BY ALL
