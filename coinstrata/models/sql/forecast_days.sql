-- uses: snapshots
-- The days on which the volume forecast is tested.
SELECT s.id AS coin_id, s.ingestion_date, ln(s.total_volume) AS actual_log_volume,
    ln(e.total_volume) AS previous_log_volume
FROM snapshots s JOIN snapshots e ON e.id = s.id AND e.ingestion_date = s.ingestion_date - 1
WHERE s.total_volume > 0 AND e.total_volume > 0
    AND s.ingestion_date > (SELECT max(ingestion_date) - 14 FROM bronze_prices)
