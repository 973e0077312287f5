-- uses: snapshots
SELECT s.id AS coin_id, s.ingestion_date, s.total_volume, count(e.total_volume) AS baseline_days,
    median(e.total_volume::DOUBLE) AS median_volume, s.total_volume / median_volume AS spike_ratio
FROM snapshots s
JOIN snapshots e
    ON e.id = s.id AND e.ingestion_date BETWEEN s.ingestion_date - 30 AND s.ingestion_date - 1
GROUP BY s.id, s.ingestion_date, s.total_volume
HAVING baseline_days >= 7 AND median_volume > 0 AND s.total_volume >= 3 * median_volume
