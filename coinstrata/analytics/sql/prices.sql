-- uses: snapshots
-- The snapshots that have a usable price.
SELECT id AS coin_id, ingestion_date, current_price AS price, market_cap, total_volume
FROM snapshots
WHERE current_price > 0
