-- uses: prices
SELECT s.id AS coin_id, s.ingestion_date,
    (p.price - d1.price) / d1.price * 100 AS change_1d_pct,
    (p.price - d7.price) / d7.price * 100 AS change_7d_pct,
    (p.price - d30.price) / d30.price * 100 AS change_30d_pct,
    s.price_change_percentage_7d_in_currency AS reported_7d_pct
FROM snapshots s
LEFT JOIN prices p ON p.coin_id = s.id AND p.ingestion_date = s.ingestion_date
LEFT JOIN prices d1 ON d1.coin_id = s.id AND d1.ingestion_date = s.ingestion_date - 1
LEFT JOIN prices d7 ON d7.coin_id = s.id AND d7.ingestion_date = s.ingestion_date - 7
LEFT JOIN prices d30 ON d30.coin_id = s.id AND d30.ingestion_date = s.ingestion_date - 30
