-- uses: snapshots
WITH closings AS (
    SELECT id AS coin_id, date_trunc('month', ingestion_date)::DATE AS month_start,
        max(ingestion_date) AS closing_date,
        arg_max(market_cap, ingestion_date) AS closing_market_cap
    FROM snapshots
    WHERE market_cap IS NOT NULL
    GROUP BY ALL
)
SELECT c.*, p.closing_market_cap AS previous_market_cap,
    (c.closing_market_cap - p.closing_market_cap) / nullif(p.closing_market_cap, 0) * 100
        AS change_pct
FROM closings c
LEFT JOIN closings p ON p.coin_id = c.coin_id AND p.month_start + INTERVAL 1 MONTH = c.month_start
