-- uses: snapshots
SELECT s.id AS coin_id, s.ingestion_date, s.total_volume,
    (sum(e.total_volume) FILTER (e.ingestion_date >= date_trunc('week', s.ingestion_date)))::BIGINT
        AS volume_wtd,
    (sum(e.total_volume) FILTER (e.ingestion_date >= date_trunc('month', s.ingestion_date)))::BIGINT
        AS volume_mtd,
    (sum(e.total_volume) FILTER (e.ingestion_date >= date_trunc('year', s.ingestion_date)))::BIGINT
        AS volume_ytd
FROM snapshots s JOIN snapshots e ON e.id = s.id AND e.ingestion_date <= s.ingestion_date
GROUP BY s.id, s.ingestion_date, s.total_volume
