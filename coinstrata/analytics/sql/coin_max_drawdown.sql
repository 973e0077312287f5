-- uses: prices
WITH troughs AS (
    SELECT *, (peak - price) / peak * 100 AS fall
    FROM (
        SELECT *, max(price) OVER (PARTITION BY coin_id ORDER BY ingestion_date) AS peak
        FROM prices)
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY fall DESC, ingestion_date) = 1
)
SELECT t.coin_id, t.fall AS max_drawdown_pct,
    min(p.ingestion_date) FILTER (p.price = t.peak) AS peak_date,
    CASE WHEN t.fall > 0 THEN t.ingestion_date END AS trough_date,
    min(p.ingestion_date) FILTER (p.price >= t.peak AND p.ingestion_date > t.ingestion_date)
        AS recovery_date
FROM troughs t LEFT JOIN prices p ON p.coin_id = CASE WHEN t.fall > 0 THEN t.coin_id END
GROUP BY t.coin_id, t.fall, t.ingestion_date
